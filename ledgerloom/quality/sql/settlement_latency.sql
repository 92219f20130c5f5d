SELECT product, event_ts_utc::DATE AS date,
    count(*) AS completed,
    count(*) FILTER (delay < 0) AS negative_delays,
    quantile_disc(delay, 0.5) FILTER (delay >= 0) AS p50_us,
    quantile_disc(delay, 0.95) FILTER (delay >= 0) AS p95_us,
    quantile_disc(delay, 0.99) FILTER (delay >= 0) AS p99_us
FROM (
    SELECT 'trade' AS product, event_ts_utc, epoch_us(trade_updated_ts_utc) - epoch_us(event_ts_utc) AS delay
    FROM latest_trades WHERE status = 'FILLED'
    UNION ALL
    SELECT 'p2p', event_ts_utc, epoch_us(updated_at_utc) - epoch_us(event_ts_utc)
    FROM latest_transfers WHERE status = 'SUCCESS'
)
WHERE delay IS NOT NULL
GROUP BY ALL
