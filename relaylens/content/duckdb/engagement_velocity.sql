SELECT note_id, published_at, count(*) AS engagement_count, min(engaged_at) AS first_engaged_at,
       count(*) FILTER (engaged_at < published_at + INTERVAL 1 HOUR) AS first_hour_count,
       count(*) FILTER (engaged_at < published_at + INTERVAL 24 HOUR) AS first_day_count,
       max(in_hour) AS peak_hour_count
FROM (
    SELECT note.id AS note_id, note.created_at AS published_at, e.created_at AS engaged_at,
           count(*) OVER (PARTITION BY note.id ORDER BY epoch_us(e.created_at)
                          RANGE BETWEEN CURRENT ROW AND 3599999999 FOLLOWING) AS in_hour
    FROM distinct_events note JOIN engagements e ON target = note.id AND e.created_at >= note.created_at
    WHERE note.kind = 1
)
GROUP BY ALL
