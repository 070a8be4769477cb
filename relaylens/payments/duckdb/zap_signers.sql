SELECT signer, count(*) AS payment_count, count(*) FILTER (payer = signer) AS own_payments,
       count(DISTINCT payer) AS payers, sum(msats)::BIGINT AS total_msats
FROM payments GROUP BY 1
