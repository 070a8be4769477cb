-- Signed events of the counted kinds up to today, with their day and weight.
SELECT *, created_at::DATE AS day, (MAP {0: 1, 1: 2, 3: 1, 6: 3, 7: 1, 9735: 5})[kind] AS weight
FROM distinct_events
WHERE kind IN (0, 1, 3, 6, 7, 9735) AND pubkey IS NOT NULL AND created_at::DATE <= DATE '2024-01-30'
