WITH
    marts AS (
        SELECT 'user_trx_summary_' AS prefix, period_type, period_id, total_value_usd AS usd
        FROM (${user_trx_summary_refresh})
        UNION ALL
        SELECT 'token_concentration_', period_type, period_id, total_volume_usd
        FROM (${token_concentration_refresh})
    ),
    fact AS (
        SELECT unnest(['user_trx_summary_', 'token_concentration_']) AS prefix, period_type, period_id,
            trade_value_usd
        FROM (SELECT *, event_ts_utc::DATE AS date FROM merged_trades), LATERAL (${periods_of_date})
        WHERE date IS NOT NULL
    )
SELECT prefix || period_type AS table_name, period_id,
    coalesce(fsum(usd), 0) AS mart_value_usd,
    coalesce(fsum(trade_value_usd), 0) AS fact_value_usd,
    abs(mart_value_usd - fact_value_usd) <= 1e-9 * coalesce(fsum(abs(trade_value_usd)), 0) AS agrees
FROM (FROM marts UNION ALL BY NAME FROM fact)
WHERE table_name != 'token_concentration_lifetime'
GROUP BY table_name, period_id
