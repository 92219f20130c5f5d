SELECT month_id, from_state, to_state, count(*) AS users,
    users / sum(users) OVER (PARTITION BY month_id, from_state) AS transition_share
FROM (${monthly_states})
WHERE from_state IS NOT NULL
GROUP BY month_id, from_state, to_state
