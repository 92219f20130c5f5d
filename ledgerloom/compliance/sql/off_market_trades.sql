SELECT trade_id, user_id, token_id, event_ts_utc, price_usd,
    quantile_disc(price_usd, 0.5) OVER token_day AS median_price_usd,
    price_usd / median_price_usd AS price_ratio
FROM trades
WHERE status = 'FILLED' AND token_id IS NOT NULL AND event_ts_utc IS NOT NULL AND price_usd > 0
WINDOW token_day AS (PARTITION BY token_id, event_ts_utc::DATE)
QUALIFY count(*) OVER token_day >= 3 AND price_ratio NOT BETWEEN 0.8::DOUBLE AND 1.25::DOUBLE
