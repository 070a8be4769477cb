WITH recent AS (SELECT * FROM sightings WHERE arrived_at >= DATE '2024-01-29')
SELECT id AS note_id, pubkey AS author_pubkey, created_at AS published_at, content[:200] AS content_preview,
       counts.* EXCLUDE (target)
FROM recent JOIN (
    SELECT target, count(*) FILTER (kind = 7) AS reaction_count,
           count(DISTINCT npub) FILTER (kind = 7) AS unique_reactors,
           count(*) FILTER (kind = 6) AS repost_count, count(*) FILTER (kind = 9735) AS zap_count,
           reaction_count + 3 * repost_count + 10 * zap_count AS engagement_score
    FROM recent, unnest(e_values) AS named(target) GROUP BY target
) counts ON target = id
WHERE kind = 1 AND engagement_score > 0
ORDER BY 9 DESC, 1, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST
LIMIT 100
