-- Receipts with a payer, a payee and a positive amount.
SELECT created_at::DATE AS flow_date, json_value(request, '$.pubkey') ->> '$' AS payer, p_values[1] AS payee,
       msats_by_name AS msats, e_values[1] AS zapped_event, pubkey AS signer
FROM distinct_events
WHERE kind = 9735 AND payer IS NOT NULL AND payee IS NOT NULL AND msats > 0
