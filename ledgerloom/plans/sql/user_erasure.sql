WITH
    departed AS (
        SELECT user_id FROM raw_user_extracts WHERE user_id IS NOT NULL
        EXCEPT SELECT user_id FROM raw_users
        EXCEPT SELECT user_id FROM raw_user_extracts
            WHERE extract_date = (SELECT max(extract_date) FROM raw_user_extracts)
    ),
    summaries AS (
        SELECT *, if(is_erased, NULL, user_id) AS kept_id
        FROM (SELECT *, user_id IN (FROM departed) AS is_erased FROM (${user_summaries}))
    )
SELECT 'fact_trades' AS table_name, count(*) AS rows_before,
    count(*) FILTER (is_erased) AS erased_rows, count(*) AS rows_after,
    count(*) FILTER (is_erased OR user_id IS NULL) AS anonymous_rows
FROM (SELECT *, user_id IN (FROM departed) AS is_erased FROM trades)
UNION ALL
SELECT 'fact_p2p', count(*), count(*) FILTER (is_erased), count(*),
    count(*) FILTER (is_erased OR sender_id IS NULL OR receiver_id IS NULL)
FROM (
    SELECT *, sender_id IN (FROM departed) OR receiver_id IN (FROM departed) AS is_erased
    FROM transfers
)
UNION ALL
SELECT 'user_trx_summary_' || period_type, count(period_id), count(*) FILTER (is_erased),
    count(DISTINCT (kept_id, period_id)) FILTER (period_id IS NOT NULL),
    count(DISTINCT period_id) FILTER (kept_id IS NULL)
FROM (SELECT unnest(['daily', 'weekly', 'monthly', 'lifetime']) AS period_type)
LEFT JOIN summaries USING (period_type)
GROUP BY period_type
