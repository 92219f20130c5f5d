WITH
    trades AS (FROM latest_trades),
    transfers AS (FROM latest_transfers WHERE status = 'SUCCESS' AND event_ts_utc IS NOT NULL),
    placed AS (
        SELECT strftime(event_ts_utc::DATE, '%Y-%m') AS month_id, transfer_id, sender_id,
            coalesce((SELECT min(region) FROM raw_users WHERE user_id = sender_id), 'unknown') AS sender_region,
            coalesce((SELECT min(region) FROM raw_users WHERE user_id = receiver_id), 'unknown')
                AS receiver_region
        FROM transfers
    )
SELECT month_id, sender_region, receiver_region,
    count(DISTINCT sender_id) AS senders,
    count(*) AS transfers,
    count(*) - count(usd) AS unpriced_transfers,
    coalesce(fsum(usd), 0) AS value_usd
FROM placed
    LEFT JOIN (SELECT transfer_id, value_usd AS usd FROM (${p2p_usd_value}) WHERE value_usd > 0)
    USING (transfer_id)
GROUP BY ALL
