WITH once AS (
    SELECT DISTINCT ON (kind, id) coalesce(npub, pubkey) AS who, created_at::DATE AS day,
           if(who IS NULL OR day IS NULL, NULL, kind) AS counted
    FROM sightings WHERE id IS NOT NULL AND kind IN (0, 1, 3, 6, 7, 9735) AND arrived_at >= DATE '2024-01-27'
    ORDER BY ingestion_date DESC NULLS LAST
), rebuilt AS (
    SELECT who, day, coalesce(sum((MAP {0: 1, 1: 2, 3: 1, 6: 3, 7: 1, 9735: 5})[counted]), 0)::BIGINT AS score,
           list(counted) AS kinds
    FROM once GROUP BY ALL
), compared AS (
    SELECT *, [pair[1] FOR pair IN [
        ('activity_score', activity_score - score),
        ('contact_list_updates', contact_list_updates - len([k FOR k IN kinds IF k = 3])),
        ('notes_published', notes_published - len([k FOR k IN kinds IF k = 1])),
        ('profile_updates', profile_updates - len([k FOR k IN kinds IF k = 0])),
        ('reactions_sent', reactions_sent - len([k FOR k IN kinds IF k = 7])),
        ('reposts_made', reposts_made - len([k FOR k IN kinds IF k = 6])),
        ('zaps_sent_count', zaps_sent_count - len([k FOR k IN kinds IF k = 9735]))
    ] IF pair[2] <> 0] AS changed_columns
    FROM user_activity LEFT JOIN rebuilt ON who IS NOT DISTINCT FROM npub AND day IS NOT DISTINCT FROM activity_date
)
SELECT npub, activity_date, activity_score AS old_score, score AS new_score,
       CASE WHEN score IS NULL THEN 'removed' WHEN changed_columns = [] THEN 'same' ELSE 'changed' END AS status,
       changed_columns
FROM compared
