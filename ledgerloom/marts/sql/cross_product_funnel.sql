WITH
    members AS (
        SELECT * REPLACE (coalesce(first_p2p_ts, first_trade_ts)::DATE AS cohort_date)
        FROM (${first_activity})
    ),
    early AS (
        SELECT DISTINCT user_id, activity
        FROM (${user_events}) JOIN members USING (user_id)
        WHERE event_date >= cohort_date
            AND event_ts_utc <= (cohort_date + if(activity = 'p2p', 7, 30))::TIMESTAMPTZ
    )
SELECT cohort_date, cohort_type, region,
    count(DISTINCT user_id) AS cohort_size,
    count(*) FILTER (user_id IN (SELECT user_id FROM early WHERE activity = 'p2p')) AS did_p2p_7d,
    count(*) FILTER (user_id IN (SELECT user_id FROM early WHERE activity = 'trade')) AS did_trade_30d,
    avg(first_trade_ts::DATE - cohort_date) AS avg_days_to_trade,
    (FROM run_time) AS loaded_at_utc
FROM members JOIN raw_users USING (user_id)
GROUP BY cohort_date, cohort_type, region
