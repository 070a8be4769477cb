SELECT ingestion_date, coalesce(loaded, 0) AS rows_before, rows_after, rows_before <> rows_after AS rewritten
FROM (SELECT ingestion_date, count(*) AS rows_after FROM all_sightings GROUP BY ALL)
LEFT JOIN (SELECT ingestion_date, count(*) AS loaded FROM flat_events_incremental GROUP BY ALL) USING (ingestion_date)
WHERE ingestion_date IS NOT NULL
