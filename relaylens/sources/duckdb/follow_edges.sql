-- The follow graph.
SELECT DISTINCT pubkey AS follower, followee
FROM newest_events, unnest(p_values) AS listed(followee)
WHERE kind = 3 AND followee NOT IN ('', pubkey)
