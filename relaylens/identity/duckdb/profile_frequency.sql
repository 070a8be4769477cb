SELECT field, value, count(*) AS account_count
FROM (
    SELECT unnest(['username', 'description']) AS field, unnest([username, description]) AS value
    FROM latest_profiles
)
WHERE value <> '' GROUP BY ALL
