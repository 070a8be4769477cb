WITH quarter AS (
    SELECT DISTINCT ON (kind, id) * FROM sightings WHERE id IS NOT NULL AND arrived_at >= DATE '2023-11-01'
    ORDER BY ingestion_date DESC NULLS LAST
)
SELECT note.id AS note_id, note.pubkey AS author_pubkey, note.created_at AS published_at,
       count(*) FILTER (e.kind = 7) AS reaction_count, count(*) FILTER (e.kind = 6) AS repost_count,
       count(*) FILTER (e.kind = 1) AS reply_count, count(*) FILTER (e.kind = 9735) AS zap_count,
       count(DISTINCT e.pubkey) AS unique_engagers,
       coalesce(sum(e.msats_by_name) FILTER (
           e.kind = 9735 AND e.msats_by_name > 0 AND e.p_values[1] IS NOT NULL
           AND (json_value(e.request, '$.pubkey') ->> '$') IS NOT NULL
       ), 0)::BIGINT AS total_zap_msats,
       reaction_count + 3 * repost_count + 2 * reply_count + zap_count + total_zap_msats / 1000000 AS engagement_score
FROM quarter note JOIN (SELECT *, unnest(list_distinct(e_values)) AS target FROM quarter) e ON target = note.id
WHERE note.kind = 1 AND e.kind IN (1, 6, 7, 9735)
GROUP BY 1, 2, 3
