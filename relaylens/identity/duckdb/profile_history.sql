WITH dated AS (
    SELECT DISTINCT ON (pubkey, created_at) pubkey, created_at, id, p.* EXCLUDE (content),
           to_json([username, description, display_name, picture, nip05]) AS fields
    FROM distinct_events e JOIN profile_fields p ON p.content IS NOT DISTINCT FROM e.content
    WHERE kind = 0 AND pubkey IS NOT NULL AND created_at IS NOT NULL ORDER BY id DESC
)
SELECT pubkey, (row_number() OVER timeline)::INTEGER AS version_number, id AS event_id, created_at AS valid_from,
       lead(created_at) OVER timeline AS valid_to, username, description, display_name, picture, nip05
FROM (SELECT * FROM dated QUALIFY fields IS DISTINCT FROM lag(fields) OVER (PARTITION BY pubkey ORDER BY created_at))
WINDOW timeline AS (PARTITION BY pubkey ORDER BY created_at)
