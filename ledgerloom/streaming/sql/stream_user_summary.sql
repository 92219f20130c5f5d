WITH versions AS (SELECT DISTINCT * FROM raw_trades), trades AS (${typed_trades})
SELECT * EXCLUDE (period_type) FROM (${user_trx_summary_daily})
