-- The latest version of each event that has a user and a time; `usd` is a trade's positive value.
SELECT *
FROM (
    SELECT user_id, event_ts_utc, true AS is_trade, if(trade_value_usd > 0, trade_value_usd, 0) AS usd
    FROM latest_trades
    UNION ALL
    SELECT sender_id, event_ts_utc, false, 0 FROM latest_transfers
)
WHERE user_id IS NOT NULL AND event_ts_utc IS NOT NULL
