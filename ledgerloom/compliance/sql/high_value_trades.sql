SELECT trade_id, user_id, token_id, event_ts_utc, trade_value_usd, threshold_usd
FROM trades JOIN (
    SELECT quantile_disc(trade_value_usd, 0.999) AS threshold_usd
    FROM trades
    WHERE event_ts_utc >= (FROM run_time) - INTERVAL 720 HOURS
) ON trade_value_usd > threshold_usd
