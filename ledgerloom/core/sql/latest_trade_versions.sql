WITH deliveries AS (SELECT *, count(*) OVER (PARTITION BY trade_id) AS rows_seen FROM raw_trades)
FROM (${newest_trades})
