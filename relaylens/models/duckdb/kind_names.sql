SELECT id, kind, npub, created_at, (SELECT min(kind_name) FROM event_kinds k WHERE k.kind = e.kind) AS kind_name
FROM dedup_events e
