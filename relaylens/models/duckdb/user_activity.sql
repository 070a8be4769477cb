SELECT who AS npub, day AS activity_date,
       count(*) FILTER (counted = 1) AS notes_published, count(*) FILTER (counted = 7) AS reactions_sent,
       count(*) FILTER (counted = 6) AS reposts_made, count(*) FILTER (counted = 9735) AS zaps_sent_count,
       count(*) FILTER (counted = 0) AS profile_updates, count(*) FILTER (counted = 3) AS contact_list_updates,
       coalesce(sum((MAP {0: 1, 1: 2, 3: 1, 6: 3, 7: 1, 9735: 5})[counted]), 0)::BIGINT AS activity_score
FROM (
    SELECT coalesce(npub, pubkey) AS who, created_at::DATE AS day, if(who IS NULL OR day IS NULL, NULL, kind) AS counted
    FROM sightings WHERE kind IN (0, 1, 3, 6, 7, 9735) AND arrived_at >= DATE '2024-01-27'
)
GROUP BY ALL
