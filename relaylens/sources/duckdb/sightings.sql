-- The parsed rows of the history.
SELECT * FROM all_sightings WHERE NOT delivered
