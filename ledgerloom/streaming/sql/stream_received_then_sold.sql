SELECT transfer_id, receiver_id, token_id, transfers.event_ts_utc AS received_ts,
    min(trades.event_ts_utc) AS first_sold_ts
FROM transfers JOIN trades USING (token_id)
WHERE transfers.status = 'SUCCESS' AND trades.status = 'FILLED' AND side = 'SELL' AND user_id = receiver_id
    AND trades.event_ts_utc BETWEEN transfers.event_ts_utc AND transfers.event_ts_utc + INTERVAL 24 HOURS
GROUP BY ALL
