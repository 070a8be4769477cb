-- The network statistics of every arrival day.
SELECT arrived_at::DATE AS activity_date,
       count(*) FILTER (kind = 0) AS profile_updates, count(*) FILTER (kind = 1) AS notes_published,
       count(*) FILTER (kind = 3) AS contact_list_updates, count(*) FILTER (kind = 6) AS reposts,
       count(*) FILTER (kind = 7) AS reactions, count(*) FILTER (kind = 9735) AS zaps, count(*) AS total_events,
       count(DISTINCT npub) FILTER (kind = 0) AS unique_profile_updates,
       count(DISTINCT npub) FILTER (kind = 1) AS unique_note_authors,
       count(DISTINCT npub) FILTER (kind = 3) AS unique_contact_updaters,
       count(DISTINCT npub) FILTER (kind = 7) AS unique_reactors,
       count(DISTINCT npub) FILTER (kind = 9735) AS unique_zappers,
       count(DISTINCT npub) AS daily_active_users, zaps AS total_zap_events
FROM sightings WHERE arrived_at IS NOT NULL
GROUP BY 1
