SELECT event_ts_utc::DATE AS snapshot_date, status,
    count(*) AS cnt,
    coalesce(status IN ('FAILED', 'CANCELLED', 'PENDING'), true) AS accepted,
    fsum(trade_value_usd) AS value_usd
FROM trades
WHERE status IS DISTINCT FROM 'FILLED'
GROUP BY ALL
