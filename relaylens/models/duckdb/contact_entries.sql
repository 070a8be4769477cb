SELECT npub, tag[2] AS contact_pubkey,
       (SELECT min(s.npub) FROM sightings s WHERE s.pubkey = entries.tag[2]) AS contact_npub,
       tag[3] AS relay_url, tag[4] AS petname, created_at
FROM (
    SELECT DISTINCT ON (npub, tag[2]) *
    FROM (SELECT npub, created_at, unnest(tags) AS tag, generate_subscripts(tags, 1) AS place FROM latest_contact_lists)
    WHERE tag[1] = 'p' AND tag[2] IS NOT NULL ORDER BY place
) entries
