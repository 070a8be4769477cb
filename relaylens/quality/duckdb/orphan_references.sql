SELECT target AS target_id, count(*) AS engagement_count, count(DISTINCT pubkey) AS account_count,
       min(created_at) AS first_referenced_at
FROM engagements WHERE NOT EXISTS (SELECT 1 FROM sightings s WHERE s.id = target)
GROUP BY 1
