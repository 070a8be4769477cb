SELECT npub, sum(activity_score)::BIGINT AS total_activity_score, sum(notes_published)::BIGINT AS total_notes,
       sum(zaps_sent_count)::BIGINT AS total_zaps
FROM user_activity WHERE activity_date >= DATE '2024-01-23'
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
