WITH
    stored AS (${first_run} FROM (${cross_product_funnel})),
    fresh AS (${second_run} FROM (${cross_product_funnel})),
    mark AS (SELECT coalesce(max(cohort_date), DATE '1970-01-01') FROM stored)
SELECT DISTINCT ON (cohort_date, cohort_type, region) *
FROM (FROM stored UNION ALL FROM fresh WHERE cohort_date >= (FROM mark))
ORDER BY loaded_at_utc DESC
