SELECT note.pubkey AS author_pubkey, count(*) AS engagement_count, count(valid_from) AS from_followers,
       from_followers / engagement_count AS follower_share
FROM engagements e
JOIN distinct_events note ON note.kind = 1 AND note.id = target AND note.pubkey <> e.pubkey
LEFT JOIN social_graph_history ON follower = e.pubkey AND followee = note.pubkey
    AND valid_from <= e.created_at AND coalesce(valid_to > e.created_at, true)
WHERE e.kind <> 9735 AND e.created_at IS NOT NULL GROUP BY 1
