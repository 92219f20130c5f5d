WITH
    numbered AS MATERIALIZED (SELECT *, (row_number() OVER ())::VARCHAR AS number FROM raw_trades),
    versions AS (SELECT * REPLACE (number AS trade_id) FROM numbered)
SELECT raw.* EXCLUDE (number),
    concat_ws(',',
        if(raw.trade_id IS NULL, 'null_id', NULL),
        if(raw.user_id IS NOT NULL AND NOT EXISTS (FROM raw_users WHERE user_id = raw.user_id),
            'unknown_user', NULL),
        if(raw.token_id IS NOT NULL AND NOT EXISTS (FROM raw_tokens WHERE token_id = raw.token_id),
            'unknown_token', NULL),
        if(typed.price_usd IS NULL, 'bad_price', NULL),
        if(typed.quantity IS NULL, 'bad_quantity', NULL),
        if(typed.status NOT IN ('FILLED', 'FAILED', 'CANCELLED', 'PENDING'), 'bad_status', NULL),
        if(trade_created_time IS NULL, 'null_time', NULL),
        if(trade_updated_time < trade_created_time, 'time_order', NULL)
    ) AS reasons
FROM numbered AS raw JOIN (${typed_trades}) AS typed ON number = typed.trade_id
WHERE reasons != ''
