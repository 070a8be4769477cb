SELECT id, count(*) AS variant_count, sum(copies)::BIGINT AS row_count
FROM (SELECT id, kind, pubkey, created_at, content, tags, count(*) AS copies FROM sightings GROUP BY ALL)
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
