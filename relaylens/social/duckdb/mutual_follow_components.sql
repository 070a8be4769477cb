WITH RECURSIVE reach AS (
    SELECT follower AS pubkey, followee AS reached FROM friends
    UNION
    SELECT pubkey, followee FROM reach JOIN friends ON follower = reached
)
SELECT pubkey, min(reached) AS component_id, count(*) AS component_size FROM reach GROUP BY pubkey
