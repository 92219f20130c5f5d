SELECT transfer_id, sender_id, receiver_id, token_id, event_ts_utc, amount, threshold
FROM transfers JOIN (${transfer_thresholds}) USING (token_id)
WHERE amount > threshold
