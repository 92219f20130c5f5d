SELECT event_dt_jkt::DATE AS local_date, token_id,
    fsum(trade_value_usd) AS total_volume_usd,
    total_volume_usd / nullif(sum(total_volume_usd) OVER (PARTITION BY local_date), 0) AS market_share
FROM trades
WHERE event_dt_jkt IS NOT NULL AND trade_value_usd IS NOT NULL
GROUP BY local_date, token_id
