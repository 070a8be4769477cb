WITH receipts AS (
    SELECT created_at::DATE AS zap_date, msats_by_position AS requested,
           lower([tag[2] FOR tag IN tags IF tag[1] = 'bolt11'][1]) AS invoice,
           try_cast(regexp_extract(invoice, '^ln[a-z]+0*([0-9]{1,21})[munp]1', 1) AS HUGEINT) AS units,
           units * CASE regexp_extract(invoice, '[0-9]([munp])1', 1)
                   WHEN 'm' THEN 1000000000 WHEN 'u' THEN 1000000 WHEN 'n' THEN 1000 ELSE 1 END AS tenths,
           if(tenths % 10 = 0, try_cast(tenths // 10 AS BIGINT), NULL) AS invoiced
    FROM distinct_events WHERE kind = 9735
)
SELECT zap_date, count(*) AS receipt_count, count(invoiced) AS invoiced_count, count(requested) AS requested_count,
       try_cast(coalesce(sum(invoiced), 0) AS BIGINT) AS invoiced_msats,
       try_cast(coalesce(sum(requested), 0) AS BIGINT) AS requested_msats,
       count(*) FILTER (abs(invoiced::HUGEINT - requested) >= 1000) AS mismatch_count
FROM receipts GROUP BY 1
