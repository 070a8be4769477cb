SELECT pubkey, activity_date,
       count(*) FILTER (kind = 1) AS notes_published, count(*) FILTER (kind = 7) AS reactions_sent,
       count(*) FILTER (kind = 6) AS reposts_made, count(*) FILTER (kind = 9735) AS zaps_sent_count,
       count(*) FILTER (kind = 0) AS profile_updates, count(*) FILTER (kind = 3) AS contact_list_updates,
       sum((MAP {0: 1, 1: 2, 3: 1, 6: 3, 7: 1, 9735: 5})[kind])::BIGINT AS activity_score
FROM (SELECT DISTINCT id, kind, pubkey, created_at::DATE AS activity_date FROM all_sightings)
WHERE kind IN (0, 1, 3, 6, 7, 9735) AND id IS NOT NULL AND pubkey IS NOT NULL AND activity_date IS NOT NULL
GROUP BY ALL
