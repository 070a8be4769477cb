SELECT activity_date, count(DISTINCT pubkey) FILTER (day = activity_date) AS dau,
       count(DISTINCT pubkey) FILTER (day > activity_date - 7) AS wau, count(DISTINCT pubkey) AS mau,
       dau / mau AS stickiness
FROM (SELECT DISTINCT day AS activity_date FROM actions)
JOIN actions ON day BETWEEN activity_date - 29 AND activity_date
GROUP BY 1
