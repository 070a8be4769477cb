SELECT ingestion_date, count(*) AS row_count, coalesce(sum(length(raw_payload)), 0)::BIGINT AS payload_chars,
       max(arrived_at) AS last_arrived_at, count(*) FILTER (arrived_at >= DATE '2024-01-27') AS lookback_rows
FROM all_sightings GROUP BY 1
