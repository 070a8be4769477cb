WITH lists AS (
    SELECT pubkey, if(json_valid(content), content, 'null') AS relays FROM newest_events WHERE kind = 3
), named AS (
    SELECT pubkey, unnest(json_keys(relays)) AS url, unnest(json_extract(relays, '$.*')) AS uses
    FROM lists WHERE json_type(relays) = 'OBJECT'
)
SELECT rtrim(lower(url), '/') AS relay, count(DISTINCT pubkey) AS accounts,
       count(DISTINCT pubkey) FILTER (json_extract_string(uses, '$.read') = 'true') AS readers,
       count(DISTINCT pubkey) FILTER (json_extract_string(uses, '$.write') = 'true') AS writers
FROM named GROUP BY 1
