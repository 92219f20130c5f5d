WITH
    receipts AS (
        SELECT receiver_id AS user_id, min(event_ts_utc) AS received
        FROM transfers
        WHERE status = 'SUCCESS' AND receiver_id IS NOT NULL AND event_ts_utc IS NOT NULL
        GROUP BY ALL
    )
SELECT strftime(received::DATE, '%Y-%m') AS month_id,
    count(*) AS recipients,
    count(*) FILTER (first_p2p_ts <= received + INTERVAL 720 HOURS) AS sent_30d,
    count(*) FILTER (first_trade_ts <= received + INTERVAL 720 HOURS) AS traded_30d,
    count(*) - count(cohort_date) AS never_active
FROM receipts LEFT JOIN (${first_activity}) USING (user_id)
WHERE coalesce(received < first_p2p_ts, true) AND coalesce(received < first_trade_ts, true)
GROUP BY ALL
