SELECT followed_pubkey_hex AS pubkey_hex, count(DISTINCT npub) AS follower_count FROM follows GROUP BY 1
