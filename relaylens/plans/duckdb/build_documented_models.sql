SELECT *, failures = 0 AS passed FROM (
    SELECT 'zap_events' AS model, 'amount_msats' AS column_name, 'not_null' AS test_name, 'Amount paid' AS description,
           count(*) AS failures
    FROM zap_events WHERE amount_msats IS NULL
    UNION ALL SELECT 'latest_profiles', 'username', 'not_null', 'Shown name', count(*)
    FROM latest_profiles WHERE username IS NULL
    UNION ALL SELECT 'content_engagement', 'note_id', 'unique', 'The note''s id', count(note_id)
    FROM (SELECT note_id FROM content_engagement QUALIFY count(*) OVER (PARTITION BY note_id) > 1)
    UNION ALL SELECT 'dedup_events', 'kind', 'accepted_values', 'Kind, as a number', count(*)
    FROM dedup_events WHERE kind NOT IN (0, 1, 3, 6, 7, 9735)
    UNION ALL SELECT 'follows', 'followed_pubkey_hex', 'relationships', NULL, count(followed_pubkey_hex)
    FROM follows ANTI JOIN latest_profiles ON followed_pubkey_hex = pubkey_hex
)
