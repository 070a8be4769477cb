-- Every note with the points of its engagements.
SELECT *, (SELECT coalesce(sum(points), 0)::BIGINT FROM engagements WHERE target = note.id) AS points
FROM distinct_events note WHERE kind = 1
