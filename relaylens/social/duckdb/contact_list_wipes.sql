WITH lists AS (
    SELECT pubkey, id, created_at, list_distinct([key FOR key IN p_values IF key NOT IN ('', pubkey)]) AS listed
    FROM distinct_events WHERE kind = 3 AND pubkey IS NOT NULL AND created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pubkey, created_at ORDER BY id DESC) = 1
), neighbours AS (
    SELECT *, lag(listed) OVER in_order AS earlier, lead(listed) OVER in_order AS later,
           lead(created_at) OVER in_order AS next_list_at
    FROM lists WINDOW in_order AS (PARTITION BY pubkey ORDER BY created_at)
), compared AS (
    SELECT *, [key FOR key IN earlier IF NOT list_contains(listed, key)] AS dropped FROM neighbours
)
SELECT pubkey, id AS event_id, created_at AS wiped_at, len(earlier) AS contacts_before,
       len(dropped) AS contacts_dropped, next_list_at,
       if(later IS NULL, NULL, len([key FOR key IN dropped IF list_contains(later, key)])) AS contacts_restored
FROM compared WHERE len(earlier) >= 5 AND len(dropped) >= 0.8 * len(earlier)
