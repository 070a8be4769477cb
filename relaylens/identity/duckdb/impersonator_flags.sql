SELECT *, coalesce(username_frequency >= 5 AND username_follower_ratio <= 0.1, false) AS username_flag,
       coalesce(description_frequency >= 3 AND description_follower_ratio <= 0.1, false) AS description_flag,
       username_frequency / (username_frequency + 1) * (1 - coalesce(username_follower_ratio, 1) / 2)
       + description_frequency / (description_frequency + 1) * (1 - coalesce(description_follower_ratio, 1) / 2)
           AS risk_score
FROM (
    SELECT pubkey_hex, npub, username, n AS follower_count,
           count(nullif(username, '')) OVER named AS username_frequency,
           count(nullif(description, '')) OVER described AS description_frequency,
           if(username <> '', n / nullif(max(n) OVER named, 0), NULL) AS username_follower_ratio,
           if(description <> '', n / nullif(max(n) OVER described, 0), NULL) AS description_follower_ratio
    FROM (SELECT *, coalesce(follower_count, 0) AS n FROM latest_profiles LEFT JOIN follower_counts USING (pubkey_hex))
    WINDOW named AS (PARTITION BY username), described AS (PARTITION BY description)
)
WHERE username_flag OR description_flag
