WITH sized AS (SELECT *, count(*) OVER (PARTITION BY follower) AS size FROM follow_edges QUALIFY size >= 10)
SELECT a.follower AS pubkey_a, b.follower AS pubkey_b, count(*) AS shared_count,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.followee = b.followee AND a.follower < b.follower
GROUP BY 1, 2, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
