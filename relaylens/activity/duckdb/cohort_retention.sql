WITH cohorts AS (
    SELECT pubkey, date_trunc('week', min(day))::DATE AS cohort_week, count(*) OVER (PARTITION BY cohort_week) AS size
    FROM actions GROUP BY pubkey
)
SELECT cohort_week, ((day - cohort_week) // 7)::INTEGER AS week_offset, count(DISTINCT pubkey) AS active_accounts,
       any_value(size) AS cohort_size, active_accounts / cohort_size AS retention
FROM actions JOIN cohorts USING (pubkey) GROUP BY 1, 2
