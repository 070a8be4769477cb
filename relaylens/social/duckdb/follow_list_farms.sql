WITH RECURSIVE alike AS (
    SELECT unnest([pubkey_a, pubkey_b]) AS one, unnest([pubkey_b, pubkey_a]) AS other FROM similar_follow_lists
), reach AS (
    SELECT one AS pubkey, other AS reached FROM alike
    UNION
    SELECT pubkey, other FROM reach JOIN alike ON one = reached
)
SELECT pubkey, min(reached) AS farm_id, count(*) AS farm_size FROM reach GROUP BY pubkey
