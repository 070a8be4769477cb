SELECT *, mutual_count / nullif(following_count, 0) AS reciprocity
FROM (
    SELECT pubkey, (SELECT count(*) FROM follow_edges WHERE follower = pubkey) AS following_count,
           (SELECT count(*) FROM follow_edges WHERE followee = pubkey) AS follower_count,
           (SELECT count(*) FROM friends WHERE follower = pubkey) AS mutual_count
    FROM (SELECT DISTINCT unnest([follower, followee]) AS pubkey FROM follow_edges)
)
