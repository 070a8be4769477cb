WITH named AS (
    SELECT pubkey, username, lower(username) AS name,
           (SELECT count(*) FROM follow_edges WHERE followee = pubkey) AS followers
    FROM newest_events e JOIN profile_fields p ON p.content = e.content WHERE kind = 0 AND username <> ''
)
SELECT DISTINCT ON (a.pubkey) a.pubkey, a.username, a.followers,
       b.pubkey AS original_pubkey, b.username AS original_username, b.followers AS original_followers
FROM named a JOIN named b ON a.username <> b.username AND b.followers >= greatest(1, 10 * a.followers)
-- DuckDB's edit distance counts bytes, so the characters are compared here.
WHERE abs(len(a.name) - len(b.name)) <= 1 AND list_bool_or([
    a.name[:i] = b.name[:i]
    AND (a.name[i + 2:] IN (b.name[i + 1:], b.name[i + 2:]) OR a.name[i + 1:] = b.name[i + 2:])
    FOR i IN range(len(a.name) + 1)
])
ORDER BY b.followers DESC, b.pubkey
