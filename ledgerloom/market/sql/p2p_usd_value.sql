WITH
    quotes AS (
        SELECT token_id AS quoted, event_ts_utc AS price_ts, max(price_usd) AS price_usd
        FROM trades
        WHERE status = 'FILLED' AND price_usd > 0 AND event_ts_utc IS NOT NULL
        GROUP BY ALL
    )
SELECT transfer_id, sender_id, token_id, event_ts_utc, amount, price_ts, price_usd,
    amount * price_usd AS value_usd
FROM transfers ASOF LEFT JOIN quotes ON token_id = quoted AND event_ts_utc >= price_ts
