SELECT period_id::DATE AS date, * EXCLUDE (period_type, period_id), (FROM run_time) AS loaded_at_utc
FROM (${token_shares})
WHERE period_type = 'daily'
