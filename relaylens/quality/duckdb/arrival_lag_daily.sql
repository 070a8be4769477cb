SELECT * EXCLUDE (lags), lags[(len(lags) + 1) // 2] AS median_lag_seconds,
       lags[(len(lags) * 99 + 99) // 100] AS p99_lag_seconds
FROM (
    SELECT arrived_at::DATE AS arrival_date, count(*) AS row_count, count(*) - count(created_at) AS undated_count,
           count(*) FILTER (created_at > arrived_at) AS future_count,
           count(*) FILTER (arrived_at::DATE - created_at::DATE > 3) AS late_count,
           count(*) FILTER (ingestion_date < arrived_at::DATE) AS backfilled_count,
           list_sort(list((epoch_us(arrived_at) - epoch_us(created_at)) // 1000000) FILTER (created_at <= arrived_at))
               AS lags
    FROM sightings WHERE arrived_at IS NOT NULL GROUP BY 1
)
