WITH daily AS (
    SELECT created_at::DATE AS trend_date, lower(value) AS hashtag, count(DISTINCT id) AS note_count,
           count(DISTINCT pubkey) AS author_count
    FROM distinct_events, unnest(t_values) AS tagged(value)
    WHERE kind = 1 AND value <> '' AND created_at::DATE <= DATE '2024-01-30' GROUP BY 1, 2
), compared AS (
    SELECT *, (SELECT coalesce(sum(b.note_count), 0)::BIGINT FROM daily b
               WHERE b.hashtag = a.hashtag AND a.trend_date - b.trend_date BETWEEN 1 AND 7) AS prior_count
    FROM daily a
)
SELECT *, 7 * note_count / (prior_count + 7) AS lift,
       row_number() OVER (PARTITION BY trend_date ORDER BY lift DESC, note_count DESC, hashtag) AS trend_rank
FROM compared
