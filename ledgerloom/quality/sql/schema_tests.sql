SELECT *, failures = 0 AS passed
FROM (
    SELECT 'stg_trade_id_not_null' AS test_name, count(*) - count(trade_id) AS failures FROM raw_trades
    UNION ALL
    SELECT 'stg_trade_id_unique', count(*) FROM (${duplicate_trade_ids})
    UNION ALL
    SELECT 'stg_status_accepted', count(*)
    FROM (${stg_raw_trades}) WHERE status NOT IN ('FILLED', 'FAILED', 'CANCELLED', 'PENDING')
    UNION ALL
    SELECT 'fact_trade_id_not_null', count(*) - count(trade_id) FROM trades
    UNION ALL
    SELECT 'fact_user_id_known', count(user_id) FROM trades ANTI JOIN raw_users USING (user_id)
)
