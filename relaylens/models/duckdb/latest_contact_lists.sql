SELECT DISTINCT ON (npub) npub, id AS event_id, created_at, content, tags, relay_url
FROM dedup_events WHERE kind = 3
ORDER BY created_at DESC NULLS LAST, id DESC NULLS LAST
