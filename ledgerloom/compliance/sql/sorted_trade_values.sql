-- The values, in order, whose percentiles are estimated.
SELECT strftime(event_ts_utc::DATE, '%Y-%m') AS month_id, token_id,
    list(trade_value_usd ORDER BY trade_value_usd) AS trade_values
FROM trades
WHERE event_ts_utc IS NOT NULL AND trade_value_usd IS NOT NULL
GROUP BY ALL
