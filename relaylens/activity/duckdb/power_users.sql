SELECT pubkey, sum(weight)::BIGINT AS total_score, count(*) AS action_count, count(DISTINCT day) AS active_days,
       total_score / sum(total_score) OVER () AS score_share
FROM actions GROUP BY pubkey
QUALIFY rank() OVER (ORDER BY total_score DESC) <= ceil(count(*) OVER () / 100)
