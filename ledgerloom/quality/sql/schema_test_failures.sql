SELECT 'stg_trade_id_not_null' AS test_name, 'trade_id' AS column_name, trade_id AS failing_value,
    count(*) AS row_count
FROM raw_trades WHERE trade_id IS NULL GROUP BY trade_id
UNION ALL
SELECT 'stg_trade_id_unique', 'trade_id', trade_id, row_count FROM (${duplicate_trade_ids})
UNION ALL
SELECT 'stg_status_accepted', 'status', status, count(*)
FROM (${stg_raw_trades}) WHERE status NOT IN ('FILLED', 'FAILED', 'CANCELLED', 'PENDING') GROUP BY status
UNION ALL
SELECT 'fact_user_id_known', 'user_id', user_id, count(*)
FROM trades ANTI JOIN raw_users USING (user_id) WHERE user_id IS NOT NULL GROUP BY user_id
