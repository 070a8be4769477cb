SELECT DISTINCT ON (coalesce(pubkey, npub))
       npub, pubkey AS pubkey_hex, id AS event_id, created_at, p.* EXCLUDE (content)
FROM all_sightings s JOIN profile_fields p ON p.content IS NOT DISTINCT FROM s.content
WHERE kind = 0
ORDER BY created_at DESC NULLS LAST, id DESC NULLS LAST, delivered, ingestion_date DESC NULLS LAST
