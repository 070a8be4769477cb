-- Distinct pairs of an engaging event and its target.
SELECT DISTINCT id, kind, pubkey, created_at, target, (MAP {1: 2, 6: 3, 7: 1, 9735: 1})[kind] AS points
FROM distinct_events, unnest(e_values) AS named(target)
WHERE kind IN (1, 6, 7, 9735) AND target IS NOT NULL
