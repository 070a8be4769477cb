SELECT ingestion_date, kind, count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM (
    SELECT ingestion_date, kind, id FROM flat_events_incremental
    UNION ALL
    SELECT ingestion_date, kind, id FROM sightings QUALIFY ingestion_date = max(ingestion_date) OVER ()
)
GROUP BY ALL
