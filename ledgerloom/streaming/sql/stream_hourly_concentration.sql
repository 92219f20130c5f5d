SELECT date_trunc('hour', event_ts_utc) AS hour_start, token_id,
    fsum(trade_value_usd) AS total_volume_usd,
    total_volume_usd / nullif(sum(total_volume_usd) OVER (PARTITION BY hour_start), 0) AS market_share
FROM trades
WHERE event_ts_utc IS NOT NULL AND trade_value_usd IS NOT NULL
GROUP BY hour_start, token_id
