-- Each account's newest event of each kind.
SELECT * FROM distinct_events WHERE pubkey IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pubkey, kind ORDER BY created_at DESC NULLS LAST, id DESC) = 1
