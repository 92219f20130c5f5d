SELECT 'trade' AS activity, trade_id AS event_id, user_id, token_id, event_ts_utc,
    event_ts_utc::DATE AS event_date
FROM trades
UNION ALL
SELECT 'p2p', transfer_id, sender_id, token_id, event_ts_utc, event_ts_utc::DATE
FROM transfers
