WITH
    loads AS (
        SELECT 0 AS load_number, NULL::DATE AS day
        UNION ALL
        SELECT DISTINCT (dense_rank() OVER (ORDER BY batch_date))::INTEGER, batch_date
        FROM raw_trade_batches
    ),
    staged AS (
        FROM loads
        JOIN (FROM raw_trades UNION ALL BY NAME FROM raw_trade_batches)
            ON batch_date IS NULL OR batch_date <= day
    ),
    fact AS (
        FROM staged
        WHERE trade_id IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY load_number, trade_id ${newest_trade_first})
    ),
    checked AS (
        SELECT load_number, 'stg_trade_id_not_null' AS test_name, trade_id IS NULL AS fails FROM staged
        UNION ALL
        SELECT load_number, 'stg_trade_id_unique',
            trade_id IS NOT NULL AND 2 = row_number() OVER (PARTITION BY load_number, trade_id)
        FROM staged
        UNION ALL
        SELECT load_number, 'stg_status_accepted',
            upper(regexp_replace(status, ${outer_white_space}, '', 'g'))
                NOT IN ('FILLED', 'FAILED', 'CANCELLED', 'PENDING')
        FROM staged
        UNION ALL
        SELECT load_number, 'fact_trade_id_not_null', trade_id IS NULL FROM fact
        UNION ALL
        SELECT load_number, 'fact_user_id_known',
            user_id IS NOT NULL AND NOT EXISTS (FROM raw_users WHERE raw_users.user_id = fact.user_id)
        FROM fact
    )
SELECT load_number, day AS batch_date, test_name, count(checked.load_number) AS rows_tested,
    count(*) FILTER (fails) AS failures, failures = 0 AS passed
FROM (FROM loads, (SELECT test_name FROM (${schema_tests})))
LEFT JOIN checked USING (load_number, test_name)
GROUP BY load_number, day, test_name
