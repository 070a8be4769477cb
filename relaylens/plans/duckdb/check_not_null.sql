SELECT *, failures = 0 AS passed
FROM (
    SELECT 'user_activity' AS model, 'npub' AS column_name, count(*) - count(npub) AS failures FROM user_activity
    UNION ALL SELECT 'user_activity', 'activity_date', count(*) - count(activity_date) FROM user_activity
    UNION ALL SELECT 'content_engagement', 'note_id', count(*) - count(note_id) FROM content_engagement
    UNION ALL SELECT 'content_engagement', 'published_at', count(*) - count(published_at) FROM content_engagement
)
