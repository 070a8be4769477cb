SELECT 'flat_events' AS model, 'shared' AS schema_name, 'table' AS materialization, count(*) AS row_count
FROM flat_events_full_refresh
UNION ALL SELECT 'dedup_events', 'analytics_staging', 'view', count(*) FROM dedup_events
UNION ALL SELECT 'latest_profiles', 'analytics_staging', 'view', count(*) FROM latest_profiles
UNION ALL SELECT 'latest_contact_lists', 'analytics_staging', 'view', count(*) FROM latest_contact_lists
UNION ALL SELECT 'zap_events', 'analytics_staging', 'view', count(*) FROM zap_events
UNION ALL SELECT 'follows', 'analytics_marts', 'view', count(*) FROM follows
UNION ALL SELECT 'unfollows_daily', 'analytics_marts', 'view', count(*) FROM unfollows_daily
UNION ALL SELECT 'user_activity', 'analytics_marts', 'view', count(*) FROM user_activity
UNION ALL SELECT 'content_engagement', 'analytics_marts', 'view', count(*) FROM content_engagement
UNION ALL SELECT 'top_notes', 'analytics_marts', 'view', count(*) FROM top_notes
UNION ALL SELECT 'network_daily', 'analytics_marts', 'view', count(*) FROM network_daily
