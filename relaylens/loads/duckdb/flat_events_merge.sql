SELECT DISTINCT ON (id) id, kind, npub, created_at, content, relay_url, ingestion_date, arrived_at
FROM all_sightings WHERE id IS NOT NULL
ORDER BY ingestion_date DESC NULLS LAST, arrived_at DESC NULLS LAST, raw_payload DESC
