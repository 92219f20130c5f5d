WITH
    active AS (
        SELECT user_id, cohort_type, date_trunc('week', cohort_date)::DATE AS cohort_week,
            date_trunc('week', event_date)::DATE AS week
        FROM (${user_events}) JOIN (${listed_members}) USING (user_id)
    ),
    cells AS (
        SELECT cohort_week, cohort_type, unnest(range(((SELECT max(week) FROM active) - cohort_week) // 7 + 1))::INT AS week_offset
        FROM (SELECT DISTINCT cohort_week, cohort_type FROM active)
    )
SELECT cohort_week, cohort_type, week_offset,
    count(DISTINCT user_id) AS cohort_size,
    count(DISTINCT user_id) FILTER (week = cohort_week + 7 * week_offset) AS active_users,
    active_users / cohort_size AS retention_rate
FROM cells JOIN active USING (cohort_week, cohort_type)
GROUP BY cohort_week, cohort_type, week_offset
