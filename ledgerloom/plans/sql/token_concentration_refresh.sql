SELECT DISTINCT ON (period_type, period_id, token_id) *
FROM (
    (${first_run} SELECT *, (FROM run_time) AS loaded_at_utc FROM (${token_shares}))
    UNION ALL
    (${second_run} SELECT *, (FROM run_time) FROM (${token_shares}))
)
ORDER BY loaded_at_utc DESC
