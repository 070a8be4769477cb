SELECT follower AS pubkey, id AS note_id, followee AS author_pubkey, created_at AS published_at, points,
       (row_number() OVER (PARTITION BY follower ORDER BY points DESC, created_at DESC, id))::INTEGER AS feed_rank
FROM follow_edges JOIN scored_notes note ON note.pubkey = followee
WHERE created_at::DATE IN (DATE '2024-01-29', DATE '2024-01-30')
QUALIFY feed_rank <= 20
