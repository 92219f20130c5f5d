WITH
    cells AS (
        (${first_run} SELECT *, 1 AS run FROM (${user_retention}))
        UNION ALL
        (${second_run} SELECT *, 2 FROM (${user_retention}))
    )
SELECT cohort_date, cohort_type, region, token_category, period_offset,
    max(if(run = 1, users_active_in_period, 0)) AS users_before,
    max(if(run = 2, users_active_in_period, 0)) AS users_after,
    CASE 0 WHEN users_before THEN 'insert' WHEN users_after THEN 'delete' ELSE 'update' END AS change_type
FROM cells
GROUP BY cohort_date, cohort_type, region, token_category, period_offset
HAVING users_before != users_after
