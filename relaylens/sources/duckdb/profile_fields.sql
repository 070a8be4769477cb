-- The fields of every distinct profile document.
SELECT content, coalesce(f[1], '') AS username, coalesce(f[2], '') AS description,
       f[3] AS display_name, f[4] AS picture, f[5] AS nip05
FROM (
    SELECT DISTINCT content,
           [x ->> '$' FOR x IN json_value(if(json_valid(content), content, 'null'),
                                          ['$.name', '$.about', '$.display_name', '$.picture', '$.nip05'])] AS f
    FROM all_sightings WHERE kind = 0
)
