WITH lists AS (
    SELECT *, lag(p_values) OVER (PARTITION BY npub ORDER BY created_at NULLS FIRST, id NULLS FIRST, p_values)
              AS earlier
    FROM sightings WHERE kind = 3 AND arrived_at >= DATE '2024-01-27'
)
SELECT created_at::DATE AS date, entry AS npub, count(*) AS unfollows,
       list_sort(list_distinct(list(lists.npub))) AS unfollowed_by
FROM lists, unnest(earlier) AS entries(entry)
WHERE entry IS NOT NULL AND NOT list_contains(p_values, entry) AND len([x FOR x IN p_values IF x IS NULL]) = 0
GROUP BY 1, 2
