-- The signals from which accounts are scored for review.
WITH
    trades AS (FROM latest_trades),
    off_market AS (${off_market_trades}),
    returned AS (${round_trip_transfers}),
    arrived AS (FROM latest_transfers WHERE status = 'SUCCESS' AND sender_id != receiver_id),
    days AS (
        SELECT sender_id, count(event_ts_utc) AS sent FROM latest_transfers GROUP BY sender_id, event_ts_utc::DATE
    ),
    accounts(account) AS (
        SELECT user_id FROM trades UNION SELECT sender_id FROM latest_transfers UNION SELECT receiver_id FROM arrived
    )
SELECT account AS user_id, own_trades AS trades, own_transfers AS transfers,
    (SELECT coalesce(max(abs(trade_value_usd)), 0) FROM trades WHERE user_id = account) AS largest_trade_usd,
    (SELECT count(*) FROM trades WHERE user_id = account AND status IS DISTINCT FROM 'FILLED') / (own_trades + 5)
        AS unfilled_share,
    (SELECT count(*) FROM off_market WHERE user_id = account) / (own_trades + 5) AS off_market_share,
    (SELECT coalesce(max(sent), 0) FROM days WHERE sender_id = account) AS peak_daily_transfers,
    (SELECT count(*) FROM returned WHERE sender_id = account) / (own_transfers + 5) AS returned_share,
    (SELECT count(DISTINCT receiver_id) FROM arrived WHERE sender_id = account) AS receivers,
    (SELECT count(DISTINCT sender_id) FROM arrived WHERE receiver_id = account) AS senders
FROM accounts,
    LATERAL (SELECT count(*) AS own_trades FROM trades WHERE user_id = account),
    LATERAL (SELECT count(*) AS own_transfers FROM latest_transfers WHERE sender_id = account)
WHERE account IS NOT NULL
