-- The first reading is that of a build. The second counts each model anew, two days on and with the delivery.
WITH loaded AS (
    SELECT * FROM all_sightings
    WHERE ingestion_date >= coalesce((SELECT max(ingestion_date) FROM flat_events_full_refresh), DATE '1970-01-01')
       OR NOT delivered AND ingestion_date >= DATE '2023-11-01'
), first_copies AS (
    SELECT DISTINCT ON (id) * FROM loaded WHERE ingestion_date >= DATE '2024-01-29'
    ORDER BY ingestion_date DESC, relay_url NULLS LAST, raw_payload NULLS LAST
), last_lists AS (
    SELECT DISTINCT ON (npub) p_values FROM first_copies WHERE kind = 3
    ORDER BY created_at DESC NULLS LAST, id DESC NULLS LAST
), arrived AS (
    SELECT * FROM all_sightings WHERE arrived_at >= DATE '2024-01-29'
), list_pairs AS (
    SELECT created_at, p_values,
           lag(p_values) OVER (PARTITION BY npub ORDER BY created_at NULLS FIRST, id NULLS FIRST, p_values) AS earlier
    FROM arrived WHERE kind = 3
), mentioned AS (
    SELECT unnest(e_values) AS target, kind, arrived_at, if(kind = 9735, msats_by_position, NULL) AS msats
    FROM arrived WHERE kind IN (1, 6, 7, 9735)
), later(model, row_count) AS (
    SELECT 'flat_events', count(*) FROM loaded
    UNION ALL SELECT 'dedup_events', count(*) FROM first_copies
    UNION ALL SELECT 'latest_profiles', count(*)
    FROM (SELECT DISTINCT coalesce(pubkey, npub) FROM all_sightings WHERE kind = 0)
    UNION ALL SELECT 'latest_contact_lists', count(*) FROM last_lists
    UNION ALL SELECT 'zap_events', count(*) FROM all_sightings WHERE kind = 9735 AND arrived_at >= DATE '2024-01-02'
    UNION ALL SELECT 'follows', count(entry) FROM last_lists, unnest(p_values) AS entries(entry)
    UNION ALL SELECT 'unfollows_daily', count(*)
    FROM (
        SELECT DISTINCT created_at::DATE, entry FROM list_pairs, unnest(earlier) AS entries(entry)
        WHERE entry IS NOT NULL AND NOT list_contains(p_values, entry) AND list_count(p_values) = len(p_values)
    )
    UNION ALL SELECT 'user_activity', count(*)
    FROM (SELECT DISTINCT coalesce(npub, pubkey), created_at::DATE FROM arrived WHERE kind IN (0, 1, 3, 6, 7, 9735))
    UNION ALL SELECT 'content_engagement', count(*) FROM arrived
    WHERE kind = 1 AND id IN (
        SELECT target FROM mentioned GROUP BY target
        HAVING 10000 * sum((MAP {1: 2, 6: 3, 7: 1, 9735: 1})[kind]) + coalesce(sum(msats), 0) > 0
    )
    UNION ALL SELECT 'top_notes', least(count(*), 100) FROM arrived
    WHERE kind = 1 AND arrived_at >= DATE '2024-01-31'
      AND id IN (SELECT target FROM mentioned WHERE kind != 1 AND arrived_at >= DATE '2024-01-31')
    UNION ALL SELECT 'network_daily', count(DISTINCT arrived_at::DATE) FROM arrived
)
SELECT DATE '2024-01-30' AS read_date, model, row_count FROM build_all_models
UNION ALL SELECT DATE '2024-02-01', model, row_count FROM later
