WITH
    written AS (
        SELECT user_id, regexp_replace(signup_date, ${outer_white_space}, '', 'g') AS text
        FROM raw_users
        WHERE user_id IS NOT NULL
    ),
    signups AS (
        SELECT user_id,
            min(try_cast(text AS DATE)) FILTER (regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001') AS day
        FROM written
        GROUP BY user_id
    )
SELECT strftime(day, '%Y-%m') AS signup_month,
    count(*) AS signups,
    count(cohort_date) AS activated,
    count(*) FILTER (cohort_date - day BETWEEN 0 AND 7) AS activated_7d,
    count(*) FILTER (cohort_date < day) AS active_before_signup,
    (quantile_disc(cohort_date - day, 0.5) FILTER (cohort_date >= day))::INT AS median_delay_days
FROM signups LEFT JOIN (${first_activity}) USING (user_id)
GROUP BY ALL
