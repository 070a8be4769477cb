SELECT model, 'analytics' AS schema_name,
       if(model = 'user_activity', (SELECT count(*) FROM user_activity), (SELECT count(*) FROM content_engagement))
           AS row_count,
       count(*) AS tests_run, count(*) FILTER (NOT passed) AS tests_failed
FROM check_not_null GROUP BY model
