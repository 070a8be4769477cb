SELECT npub, tag[2] AS followed_pubkey_hex, tag[3] AS relay_hint, event_id AS source_event_id, created_at,
       created_at::DATE AS created_date
FROM latest_contact_lists, unnest(tags) AS entries(tag)
WHERE tag[1] = 'p' AND tag[2] IS NOT NULL
