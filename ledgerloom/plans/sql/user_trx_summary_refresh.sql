SELECT DISTINCT ON (user_id, period_type, period_id) * EXCLUDE (run)
FROM (
    (${first_run} SELECT *, 1 AS run FROM (${user_summaries}))
    UNION ALL
    (${second_run} SELECT *, 2 FROM (${user_summaries}))
)
ORDER BY run DESC
