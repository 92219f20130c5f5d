WITH kept AS (FROM latest_trades WHERE status = 'FILLED' AND side IN ('BUY', 'SELL'))
SELECT DISTINCT ON (opened.trade_id)
    opened.trade_id, opened.user_id, opened.token_id, opened.side, opened.event_ts_utc,
    closed.trade_id AS reversal_trade_id, closed.event_ts_utc AS reversal_ts
FROM kept AS opened JOIN kept AS closed
    ON closed.user_id = opened.user_id AND closed.token_id = opened.token_id AND closed.side != opened.side
    AND closed.event_ts_utc BETWEEN opened.event_ts_utc AND opened.event_ts_utc + INTERVAL 10 MINUTES
ORDER BY reversal_ts, reversal_trade_id
