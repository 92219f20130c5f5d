SELECT user_id, period_type, period_id,
    count(*) AS total_trades,
    count(*) FILTER (status = 'FILLED') AS filled_trades,
    fsum(trade_value_usd) FILTER (status = 'FILLED') AS filled_value_usd,
    favg(trade_value_usd) FILTER (status = 'FILLED') AS avg_filled_value_usd
FROM (SELECT *, event_ts_utc::DATE AS date FROM latest_trades), LATERAL (${periods_of_date})
WHERE date IS NOT NULL
GROUP BY ALL
