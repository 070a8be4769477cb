SELECT len(list_distinct(e_values)) > 0 AS is_reply, len([t FOR t IN t_values IF t <> '']) > 0 AS has_hashtag,
       coalesce(regexp_matches(content, '[hH][tT][tT][pP][sS]?://'), false) AS has_link,
       count(*) AS note_count, count(*) FILTER (points > 0) AS engaged_notes, avg(points) AS mean_points,
       list(points ORDER BY points)[(count(*) * 9 + 9) // 10] AS p90_points
FROM scored_notes GROUP BY 1, 2, 3
