-- One row per kind and id.
SELECT * FROM sightings
WHERE id IS NOT NULL AND kind IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY ingestion_date DESC NULLS LAST, raw_payload) = 1
