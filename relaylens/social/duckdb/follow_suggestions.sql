SELECT a.follower AS pubkey, b.followee AS suggested_pubkey, count(*) AS via_count,
       (row_number() OVER (PARTITION BY pubkey ORDER BY via_count DESC, suggested_pubkey))::INTEGER AS suggestion_rank
FROM follow_edges a JOIN follow_edges b ON a.followee = b.follower AND b.followee <> a.follower
ANTI JOIN follow_edges known ON known.follower = a.follower AND known.followee = b.followee
GROUP BY 1, 2 QUALIFY suggestion_rank <= 10
