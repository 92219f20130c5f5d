-- The user summaries of all four period lengths.
SELECT user_id, period_type, period_id,
    count(DISTINCT trade_id) AS total_trades,
    fsum(trade_value_usd) AS total_value_usd,
    favg(trade_value_usd) AS avg_trade_value_usd,
    count(*) FILTER (status = 'SUCCESS') AS successful_trades
FROM (SELECT *, event_ts_utc::DATE AS date FROM trades), LATERAL (${periods_of_date})
WHERE date IS NOT NULL
GROUP BY ALL
