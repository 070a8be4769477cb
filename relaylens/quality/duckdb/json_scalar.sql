SELECT f[1] AS id, f[2] AS kind_text, f[3] AS client, f[4] AS meta, f[5] AS meta_id, f[6] AS nested_tag_name
FROM (
    SELECT [x ->> '$'
            FOR x IN json_value(doc, ['$.id', '$.kind', '$.client', '$.meta', '$.meta.id', '$.tags[0][0]'])] AS f
    FROM sightings
)
