SELECT raw_payload AS payload, arrived_at, ingestion_date,
       CASE WHEN json_type(doc) <> 'OBJECT' THEN 'bad_json'
            WHEN id IS NULL THEN 'missing_id'
            WHEN kind IS NULL THEN 'bad_kind'
            WHEN created_at IS NULL THEN 'bad_created_at'
            WHEN coalesce(pubkey, npub) IS NULL THEN 'missing_author'
            WHEN tags IS NULL THEN 'bad_tags' END AS reason
FROM sightings WHERE reason IS NOT NULL
