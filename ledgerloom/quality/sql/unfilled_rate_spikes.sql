WITH
    daily AS (
        SELECT event_ts_utc::DATE AS date, count(*) AS trade_rows,
            count(*) FILTER (status IS DISTINCT FROM 'FILLED') AS unfilled_rows
        FROM trades
        WHERE event_ts_utc IS NOT NULL
        GROUP BY ALL
    )
SELECT *,
    unfilled_rows / trade_rows AS unfilled_rate,
    sum(unfilled_rows) OVER baseline / sum(trade_rows) OVER baseline AS baseline_rate,
    coalesce(unfilled_rows * sum(trade_rows) OVER baseline > 2 * trade_rows * sum(unfilled_rows) OVER baseline, false)
        AS is_spike
FROM daily
WINDOW baseline AS (ORDER BY date RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
