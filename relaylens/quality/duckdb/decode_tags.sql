SELECT id, kind, (place - 1)::INTEGER AS tag_index, tag[1] AS tag_name, tag[2] AS tag_value, tag
FROM (SELECT id, kind, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place FROM distinct_events)
