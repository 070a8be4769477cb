WITH recent AS (SELECT * FROM sightings WHERE arrived_at >= DATE '2024-01-27')
SELECT id AS note_id, npub AS author_npub, pubkey AS author_pubkey, created_at AS published_at,
       created_at::DATE AS published_date, content[:280] AS content_preview,
       n[1] AS reaction_count, users[1] AS unique_reactors, n[2] AS repost_count, users[2] AS unique_reposters,
       n[3] AS zap_count, users[3] AS unique_zappers, msats AS total_zap_msats,
       round(msats * 0.001, 2)::DOUBLE AS total_zap_sats, n[4] AS reply_count, users[4] AS unique_repliers,
       round(n[1] + 3 * n[2] + n[3] + 2 * n[4] + msats * 0.0001, 2)::DOUBLE AS engagement_score
FROM recent JOIN (
    SELECT target, coalesce(sum(msats_by_position) FILTER (kind = 9735), 0)::BIGINT AS msats,
           [count(*) FILTER (kind = 7), count(*) FILTER (kind = 6),
            count(*) FILTER (kind = 9735), count(*) FILTER (kind = 1)] AS n,
           [count(DISTINCT npub) FILTER (kind = 7), count(DISTINCT npub) FILTER (kind = 6),
            count(DISTINCT npub) FILTER (kind = 9735), count(DISTINCT npub) FILTER (kind = 1)] AS users
    FROM recent, unnest(e_values) AS named(target) GROUP BY target
) ON target = id
WHERE kind = 1 AND 10000 * (n[1] + 3 * n[2] + n[3] + 2 * n[4]) + msats > 0
