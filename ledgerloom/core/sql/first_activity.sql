SELECT user_id,
    min(event_ts_utc) FILTER (activity = 'p2p') AS first_p2p_ts,
    min(event_ts_utc) FILTER (activity = 'trade') AS first_trade_ts,
    coalesce(
        first(activity ORDER BY event_ts_utc, activity DESC) FILTER (event_ts_utc IS NOT NULL) || '_first',
        'unknown'
    ) AS cohort_type,
    min(event_date) AS cohort_date
FROM (${all_events})
WHERE user_id IS NOT NULL
GROUP BY user_id
