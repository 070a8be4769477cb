WITH RECURSIVE notes AS (
    SELECT id AS note_id, [e FOR e IN e_values IF e IS NOT NULL][-1] AS parent_id FROM distinct_events WHERE kind = 1
), below AS (
    SELECT note_id, coalesce(parent_id, note_id) AS root_id, (parent_id IS NOT NULL)::BIGINT AS depth,
           parent_id IS NULL AS root_found
    FROM notes WHERE parent_id IS NULL OR parent_id NOT IN (SELECT note_id FROM notes)
    UNION ALL
    SELECT notes.note_id, root_id, depth + 1, root_found FROM below JOIN notes ON parent_id = below.note_id
)
SELECT note_id, parent_id, root_id, depth, coalesce(root_found, false) AS root_found
FROM notes LEFT JOIN below USING (note_id)
