WITH
    members AS (SELECT *, date_trunc('month', cohort_date) AS start FROM (${listed_members})),
    last_day AS (SELECT max(event_date) FROM (${user_events}) SEMI JOIN members USING (user_id)),
    member_months AS (
        SELECT *, strftime(start + to_months(month_offset), '%Y-%m') AS month_id
        FROM (SELECT *, unnest(range(date_diff('month', start, (FROM last_day)) + 1))::INT AS month_offset FROM members)
    )
SELECT strftime(start, '%Y-%m') AS cohort_month, cohort_type, month_offset,
    count(DISTINCT user_id) AS cohort_size,
    coalesce(fsum(usd), 0) AS value_usd,
    sum(value_usd) OVER (PARTITION BY start, cohort_type ORDER BY month_offset) / cohort_size
        AS cumulative_value_per_user
FROM member_months LEFT JOIN volume USING (user_id, month_id)
GROUP BY start, cohort_type, month_offset
