-- Every user's state in every month from their first to the last month of anyone.
WITH
    active AS (
        SELECT user_id, date_trunc('month', event_date) AS month,
            if(count(DISTINCT activity) = 2, 'both', min(activity) || '_only') AS state
        FROM (${user_events})
        GROUP BY ALL
    ),
    calendar AS (
        SELECT user_id, unnest(generate_series(min(month), (SELECT max(month) FROM active), INTERVAL 1 MONTH)) AS month
        FROM active
        GROUP BY user_id
    )
SELECT strftime(month, '%Y-%m') AS month_id,
    lag(coalesce(state, 'inactive')) OVER (PARTITION BY user_id ORDER BY month) AS from_state,
    coalesce(state, 'inactive') AS to_state
FROM calendar LEFT JOIN active USING (user_id, month)
