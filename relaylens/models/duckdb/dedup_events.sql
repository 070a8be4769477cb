SELECT DISTINCT ON (id) * FROM flat_events_full_refresh WHERE ingestion_date >= DATE '2024-01-27'
ORDER BY ingestion_date DESC, relay_url NULLS LAST, raw_payload NULLS LAST
