SELECT * FROM network_history WHERE activity_date >= DATE '2024-01-27'
