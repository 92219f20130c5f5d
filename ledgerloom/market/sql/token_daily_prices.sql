SELECT token_id, event_ts_utc::DATE AS date,
    first(price_usd ORDER BY event_ts_utc, trade_id) AS open_usd,
    max(price_usd) AS high_usd,
    min(price_usd) AS low_usd,
    last(price_usd ORDER BY event_ts_utc, trade_id) AS close_usd,
    sum(price_usd * quantity) / sum(quantity) AS vwap_usd,
    sum(quantity) AS total_quantity,
    count(*) AS trades
FROM latest_trades
WHERE status = 'FILLED' AND token_id IS NOT NULL AND event_ts_utc IS NOT NULL AND price_usd > 0 AND quantity > 0
GROUP BY ALL
