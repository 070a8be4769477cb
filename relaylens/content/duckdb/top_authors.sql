SELECT pubkey AS author_pubkey, count(*) AS note_count, count(*) FILTER (points > 0) AS engaged_notes,
       sum(points)::BIGINT AS total_points, first(id ORDER BY points DESC, id) AS best_note_id,
       rank() OVER (ORDER BY total_points DESC) AS author_rank
FROM scored_notes WHERE pubkey IS NOT NULL GROUP BY 1
