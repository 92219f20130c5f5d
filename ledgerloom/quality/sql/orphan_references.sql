SELECT relationship, missing_id, count(*) AS row_count,
    min(event_ts_utc) AS first_seen_ts, max(event_ts_utc) AS last_seen_ts
FROM (
    SELECT 'trade_user' AS relationship, user_id AS missing_id, event_ts_utc
    FROM trades ANTI JOIN raw_users USING (user_id)
    UNION ALL
    SELECT 'trade_token', token_id, event_ts_utc FROM trades ANTI JOIN raw_tokens USING (token_id)
    UNION ALL
    SELECT 'transfer_sender', sender_id, event_ts_utc
    FROM transfers ANTI JOIN raw_users ON sender_id = user_id
    UNION ALL
    SELECT 'transfer_receiver', receiver_id, event_ts_utc
    FROM transfers ANTI JOIN raw_users ON receiver_id = user_id
    UNION ALL
    SELECT 'transfer_token', token_id, event_ts_utc FROM transfers ANTI JOIN raw_tokens USING (token_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
