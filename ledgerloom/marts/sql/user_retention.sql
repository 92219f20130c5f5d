SELECT cohort_date, cohort_type, region, token_category,
    (event_date - cohort_date)::INT AS period_offset,
    count(DISTINCT user_id) AS users_active_in_period,
    (FROM run_time) AS loaded_at
FROM (${activity_events}) JOIN (${first_activity}) USING (user_id) JOIN raw_users USING (user_id)
WHERE event_date IS NOT NULL
GROUP BY ALL
