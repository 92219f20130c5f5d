-- The latest version of each trade in `deliveries`.
SELECT *
FROM deliveries
WHERE trade_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY trade_id ${newest_trade_first})
