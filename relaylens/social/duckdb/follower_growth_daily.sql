SELECT followee, moment::DATE AS change_date, count(*) FILTER (starts) AS gained, count(*) FILTER (NOT starts) AS lost,
       (sum(gained - lost) OVER (PARTITION BY followee ORDER BY change_date))::BIGINT AS followers
FROM (
    SELECT followee, unnest([valid_from, valid_to]) AS moment, unnest([true, false]) AS starts
    FROM social_graph_history
)
WHERE moment IS NOT NULL GROUP BY 1, 2
