SELECT ingestion_date, field,
       CASE WHEN type = 'VARCHAR' THEN 'string' WHEN type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS row_count, count(*) / any_value(readable) AS share
FROM (
    SELECT *, json_type(doc, '/' || field) AS type
    FROM (
        SELECT ingestion_date, doc, count(*) OVER (PARTITION BY ingestion_date) AS readable
        FROM sightings WHERE json_type(doc) = 'OBJECT'
    ), unnest(list_distinct(json_keys(doc))) AS fields(field)
)
GROUP BY 1, 2, 3
