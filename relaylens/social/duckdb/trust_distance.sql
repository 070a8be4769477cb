WITH RECURSIVE reach(pubkey, hops, nearest_anchor) USING KEY (pubkey) AS (
    (SELECT pubkey, 0, pubkey FROM follow_reciprocity ORDER BY follower_count DESC, pubkey LIMIT 10)
    UNION ALL
    SELECT followee, min(hops) + 1, min(nearest_anchor) FROM reach JOIN follow_edges ON follower = pubkey
    WHERE followee NOT IN (SELECT pubkey FROM recurring.reach) GROUP BY followee
)
SELECT pubkey, hops, nearest_anchor FROM follow_reciprocity LEFT JOIN reach USING (pubkey)
