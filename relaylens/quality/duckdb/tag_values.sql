SELECT id, kind, e_values[1] AS first_e, [tag[4] FOR tag IN tags IF tag[1] = 'e'][1] AS first_e_marker, p_values
FROM sightings
