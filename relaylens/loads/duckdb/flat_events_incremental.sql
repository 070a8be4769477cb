SELECT id, kind, npub, created_at, content, relay_url, sig, tags, raw_payload, ingestion_date
FROM all_sightings
WHERE ingestion_date >= greatest(DATE '1970-01-01', if(delivered, (SELECT max(ingestion_date) FROM sightings), NULL))
