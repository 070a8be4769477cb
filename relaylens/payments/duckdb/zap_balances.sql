SELECT pubkey, count(*) FILTER (payer = pubkey) AS sent_count,
       coalesce(sum(msats) FILTER (payer = pubkey), 0)::BIGINT AS sent_msats,
       count(DISTINCT payee) FILTER (payer = pubkey) AS payees, count(*) FILTER (payee = pubkey) AS received_count,
       coalesce(sum(msats) FILTER (payee = pubkey), 0)::BIGINT AS received_msats,
       count(DISTINCT payer) FILTER (payee = pubkey) AS payers, received_msats - sent_msats AS net_msats
FROM payments, unnest(list_distinct([payer, payee])) AS parties(pubkey) GROUP BY pubkey
