WITH
    loads AS (
        SELECT sender_id, event_ts_utc, count(*) OVER (
            PARTITION BY sender_id ORDER BY event_ts_utc RANGE INTERVAL 24 HOURS PRECEDING
        ) AS sent
        FROM latest_transfers
        WHERE sender_id IS NOT NULL AND event_ts_utc IS NOT NULL
    )
SELECT sender_id, event_ts_utc::DATE AS date, max(sent) AS peak_transfers,
    first(event_ts_utc ORDER BY sent DESC, event_ts_utc) AS peak_ts
FROM loads
WHERE sent >= 10
GROUP BY ALL
