WITH
    marked AS (
        SELECT *, event_ts_utc > lag(event_ts_utc) OVER in_order + INTERVAL 30 MINUTES AS opens
        FROM (${latest_user_events})
        WINDOW in_order AS (PARTITION BY user_id ORDER BY event_ts_utc)
    ),
    numbered AS (
        SELECT *, 1 + count(*) FILTER (opens) OVER in_order AS session_number
        FROM marked
        WINDOW in_order AS (PARTITION BY user_id ORDER BY event_ts_utc)
    )
SELECT user_id, session_number, min(event_ts_utc) AS started_ts, max(event_ts_utc) AS ended_ts,
    count(*) FILTER (is_trade) AS trades, count(*) FILTER (NOT is_trade) AS transfers,
    fsum(usd) AS traded_usd
FROM numbered
GROUP BY ALL
