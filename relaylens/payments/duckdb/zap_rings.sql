WITH RECURSIVE reach AS (
    SELECT payer AS origin, payee AS reached FROM payments WHERE payer <> payee
    UNION
    SELECT origin, payee FROM reach JOIN payments ON payer = reached AND payer <> payee
), members AS (
    SELECT a.origin AS pubkey, min(a.reached) AS ring_id, count(*) AS ring_size
    FROM reach a JOIN reach b ON a.origin = b.reached AND a.reached = b.origin GROUP BY 1
)
SELECT a.*, sum(msats)::BIGINT AS msats_within
FROM members a JOIN payments ON payer = a.pubkey JOIN members b ON b.pubkey = payee AND a.ring_id = b.ring_id
WHERE payer <> payee GROUP BY ALL
