WITH
    stored AS (${first_run} FROM (${user_retention})),
    fresh AS (${second_run} FROM (${user_retention})),
    mark AS (SELECT coalesce(max(cohort_date), DATE '1970-01-01') FROM stored)
SELECT DISTINCT ON (cohort_date, cohort_type, region, token_category, period_offset) *
FROM (FROM stored UNION ALL FROM fresh WHERE cohort_date >= (FROM mark))
ORDER BY loaded_at DESC
