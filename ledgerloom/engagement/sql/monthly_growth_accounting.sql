SELECT month_id,
    count(*) FILTER (to_state != 'inactive') AS active_users,
    count(*) FILTER (from_state IS NULL) AS new_users,
    count(*) FILTER (from_state != 'inactive' AND to_state != 'inactive') AS retained_users,
    active_users - new_users - retained_users AS returning_users,
    count(*) FILTER (from_state != 'inactive' AND to_state = 'inactive') AS churned_users
FROM (${monthly_states})
GROUP BY month_id
