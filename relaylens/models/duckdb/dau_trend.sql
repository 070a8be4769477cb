SELECT activity_date, count(DISTINCT npub) AS dau FROM user_activity WHERE activity_date >= DATE '2023-12-31' GROUP BY 1
