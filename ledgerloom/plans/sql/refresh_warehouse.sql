WITH
    loaded AS (${first_run} FROM (${build_warehouse})),
    summaries AS (${user_trx_summary_refresh}),
    shares AS (${token_concentration_refresh}),
    refreshed AS (
        SELECT 'fact_trades' AS table_name, count(*) AS rows_after FROM merged_trades
        UNION ALL SELECT 'fact_p2p', count(*) FROM merged_transfers
        UNION ALL SELECT 'user_retention', count(*) FROM (${user_retention_high_water})
        UNION ALL SELECT 'cross_product_funnel', count(*) FROM (${cross_product_funnel_high_water})
        UNION ALL SELECT 'data_quality_check', count(*) FROM (${data_quality_high_water})
        UNION ALL FROM (${period_table_counts})
    )
SELECT table_name, row_count AS rows_before, rows_after FROM loaded JOIN refreshed USING (table_name)
