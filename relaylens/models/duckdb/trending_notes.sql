SELECT note_id, author_npub, content_preview, engagement_score, COLUMNS('^(reaction|repost|zap)_count$'), total_zap_sats
FROM content_engagement WHERE published_date >= DATE '2024-01-29'
ORDER BY 4 DESC, 1, 2 NULLS FIRST, 3 NULLS FIRST LIMIT 20
