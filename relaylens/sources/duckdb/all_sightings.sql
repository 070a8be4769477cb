-- The raw rows of the history and of the next delivery (delivered), with their payloads parsed.
WITH raw AS (
    SELECT *, false AS delivered FROM raw_events
    UNION ALL
    SELECT *, true FROM raw_delivery
), texts AS (
    SELECT *, if(json_valid(payload), payload, 'null') AS doc,
           [x ->> '$' FOR x IN json_value(doc, ['$.id', '$.kind', '$.npub', '$.pubkey', '$.createdAt',
                                                '$.content', '$.relayUrl', '$.sig', '$.tags'])] AS f,
           if(json_valid(f[9]), f[9], 'null') AS tag_text,
           regexp_extract(f[5], '^(\d{4}-\d\d-\d\d[T ](?:[01]\d|2[0-3]):\d\d:\d\d(?:\.\d+)?)(Z|[+-]\d\d:\d\d)?$',
                          ['clock', 'zone']) AS stamp
    FROM raw
)
SELECT f[1] AS id,
       if(regexp_full_match(f[2], '[+-]?\d+'), try_cast(f[2] AS BIGINT), NULL) AS kind,
       f[3] AS npub, f[4] AS pubkey,
       try_cast(stamp.clock || coalesce(nullif(stamp.zone, ''), 'Z') AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
       f[6] AS content, f[7] AS relay_url, f[8] AS sig,
       if(json_type(tag_text) = 'ARRAY',
          [if(json_type(entry) = 'ARRAY',
              [if(json_type(item) IN ('ARRAY', 'OBJECT'), NULL, item ->> '$') FOR item IN json_extract(entry, '$[*]')],
              NULL)
           FOR entry IN json_extract(tag_text, '$[*]')],
          NULL) AS tags,
       coalesce([tag[2] FOR tag IN tags IF tag[1] = 'e'], []) AS e_values,
       coalesce([tag[2] FOR tag IN tags IF tag[1] = 'p'], []) AS p_values,
       coalesce([tag[2] FOR tag IN tags IF tag[1] = 't'], []) AS t_values,
       [tag[2] FOR tag IN tags IF tag[1] = 'description'][1] AS request_text,
       if(json_valid(request_text), request_text, 'null') AS request,
       [if(regexp_full_match(amount, '[+-]?\d+'), try_cast(amount AS BIGINT), NULL)
        FOR amount IN [json_extract_string(request, '$.tags[1][1]'),
                       [json_extract_string(entry, '$[1]') FOR entry IN json_extract(request, '$.tags[*]')
                        IF json_extract_string(entry, '$[0]') = 'amount'][1]]] AS amounts,
       amounts[1] AS msats_by_position, amounts[2] AS msats_by_name,
       doc, payload AS raw_payload, arrived_at AT TIME ZONE 'UTC' AS arrived_at, ingestion_date, delivered
FROM texts
