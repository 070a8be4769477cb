WITH lists AS (
    SELECT DISTINCT ON (id) * FROM all_sightings WHERE kind = 3 AND id IS NOT NULL
    ORDER BY ingestion_date DESC NULLS LAST
), newest AS (
    SELECT DISTINCT ON (pubkey) * FROM lists WHERE pubkey IS NOT NULL ORDER BY created_at DESC NULLS LAST, id DESC
)
SELECT DISTINCT pubkey AS follower, followee, id AS source_event_id, created_at
FROM newest, unnest(p_values) AS listed(followee) WHERE followee NOT IN ('', pubkey)
