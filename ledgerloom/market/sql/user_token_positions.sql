WITH
    movements AS (
        SELECT user_id, token_id, event_ts_utc::DATE AS date, quantity AS size, side = 'BUY' AS incoming
        FROM latest_trades WHERE status = 'FILLED' AND side IN ('BUY', 'SELL')
        UNION ALL
        SELECT unnest([sender_id, receiver_id]), token_id, event_ts_utc::DATE, amount, unnest([false, true])
        FROM latest_transfers WHERE status = 'SUCCESS'
    )
SELECT user_id, token_id, date,
    sum(sum(if(incoming, size, 0))) OVER so_far AS total_in,
    sum(sum(if(incoming, 0, size))) OVER so_far AS total_out,
    total_in - total_out AS net_position
FROM movements
WHERE user_id IS NOT NULL AND token_id IS NOT NULL AND date IS NOT NULL AND size > 0
GROUP BY user_id, token_id, date
WINDOW so_far AS (PARTITION BY user_id, token_id ORDER BY date)
