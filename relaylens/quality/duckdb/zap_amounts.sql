SELECT id AS event_id, msats_by_position, msats_by_name, msats_by_position IS NOT DISTINCT FROM msats_by_name AS agree
FROM distinct_events WHERE kind = 9735
