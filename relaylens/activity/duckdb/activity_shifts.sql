WITH scores AS (
    SELECT pubkey, DATE '2024-01-24' - (7 * ((DATE '2024-01-30' - day) // 7))::INTEGER AS period_start,
           sum(weight)::BIGINT AS total
    FROM actions GROUP BY ALL
)
SELECT pubkey, period_start, coalesce(total, 0) AS score, coalesce(earlier, 0) AS previous_score,
       CASE WHEN earlier IS NULL THEN 'started' WHEN total IS NULL THEN 'stopped'
            WHEN total >= 2 * earlier THEN 'rose' WHEN total <= earlier / 2 THEN 'fell' END AS shift
FROM scores
FULL JOIN (SELECT pubkey, period_start + 7 AS period_start, total AS earlier FROM scores) USING (pubkey, period_start)
WHERE shift IS NOT NULL AND period_start <= DATE '2024-01-24'
