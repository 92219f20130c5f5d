WITH events AS (SELECT *, event_ts_utc::DATE AS date FROM (${latest_user_events}))
SELECT user_id, events.date, (events.date - earlier.date - 1)::INT AS idle_days,
    count(*) FILTER (is_trade) AS trades, count(*) FILTER (NOT is_trade) AS transfers,
    fsum(usd) AS traded_usd
FROM events ASOF JOIN (SELECT DISTINCT user_id AS who, date FROM events) AS earlier
    ON user_id = who AND events.date > earlier.date
WHERE idle_days >= 60
GROUP BY ALL
