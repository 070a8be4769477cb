SELECT flow_date, payer, payee, count(*) AS payment_count, sum(msats)::BIGINT AS total_msats, max(msats) AS max_msats,
       count(DISTINCT zapped_event) AS zapped_events
FROM payments GROUP BY ALL
