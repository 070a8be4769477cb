WITH seen AS (
    SELECT id, arrived_at, rtrim(lower(relay_url), '/') AS relay,
           count(DISTINCT [relay]) OVER (PARTITION BY id) AS relays, min(arrived_at) OVER (PARTITION BY id) AS earliest
    FROM sightings WHERE id IS NOT NULL
)
SELECT relay, count(*) AS sightings, count(DISTINCT id) AS event_count,
       count(DISTINCT id) FILTER (relays = 1) AS exclusive_count,
       count(DISTINCT id) FILTER (arrived_at = earliest) AS first_count,
       event_count / (SELECT count(DISTINCT id) FROM seen) AS coverage
FROM seen GROUP BY relay
