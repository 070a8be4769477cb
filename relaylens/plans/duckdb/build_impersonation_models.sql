SELECT * FROM build_all_models
WHERE model IN ('flat_events', 'dedup_events', 'latest_profiles', 'latest_contact_lists', 'follows')
UNION ALL SELECT 'follower_counts', 'analytics_staging', 'view', count(*) FROM follower_counts
UNION ALL SELECT 'profile_frequency', 'analytics_staging', 'view', count(*) FROM profile_frequency
UNION ALL SELECT 'impersonator_flags', 'analytics_marts', 'view', count(*) FROM impersonator_flags
