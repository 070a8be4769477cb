WITH lists AS (
    SELECT *, row_number() OVER timeline AS version, lead(created_at) OVER timeline AS replaced_at
    FROM (
        SELECT DISTINCT ON (pubkey, created_at) pubkey, created_at, p_values FROM distinct_events
        WHERE kind = 3 AND pubkey IS NOT NULL AND created_at IS NOT NULL ORDER BY id DESC
    )
    WINDOW timeline AS (PARTITION BY pubkey ORDER BY created_at)
)
SELECT pubkey AS follower, followee, min(created_at) AS valid_from, last(replaced_at ORDER BY version) AS valid_to
FROM (
    SELECT *, version - row_number() OVER (PARTITION BY pubkey, followee ORDER BY version) AS spell
    FROM lists, unnest(list_distinct(p_values)) AS listed(followee) WHERE followee NOT IN ('', pubkey)
)
GROUP BY pubkey, followee, spell
