WITH requests AS (
    SELECT DISTINCT id, pubkey, created_at, target
    FROM distinct_events, unnest(e_values) AS named(target) WHERE kind = 5
)
SELECT note.id AS note_id, note.pubkey AS author_pubkey, note.created_at AS published_at,
       min(requests.created_at) AS requested_at, count(*) AS request_count
FROM distinct_events note JOIN requests ON target = note.id AND requests.pubkey = note.pubkey
WHERE note.kind = 1
GROUP BY 1, 2, 3
