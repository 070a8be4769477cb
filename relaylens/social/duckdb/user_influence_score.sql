SELECT *, list_avg([ln(1 + part[1]) / (ln(1 + part[1]) + ln(1 + part[2]))
                    FOR part IN [[followers, 100], [points_received, 500],
                                 [engagers, 100], [received_msats, 10000000]]])
              AS influence_score
FROM (
    SELECT pubkey, (SELECT count(*) FROM follow_edges WHERE followee = a.pubkey) AS followers,
           (SELECT coalesce(sum(points), 0)::BIGINT FROM scored_notes n WHERE n.pubkey = a.pubkey) AS points_received,
           (SELECT count(DISTINCT e.pubkey) FROM engagements e JOIN scored_notes n ON n.id = target
            WHERE n.pubkey = a.pubkey AND e.pubkey <> n.pubkey) AS engagers,
           (SELECT coalesce(sum(msats), 0)::BIGINT FROM payments WHERE payee = a.pubkey) AS received_msats
    FROM (SELECT DISTINCT pubkey FROM actions) a
)
