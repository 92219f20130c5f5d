WITH summaries AS (${user_summaries}), shares AS (${token_shares})
SELECT 'fact_trades' AS table_name, 'core' AS layer, count(*) AS row_count FROM trades
UNION ALL SELECT 'fact_p2p', 'core', count(*) FROM transfers
UNION ALL SELECT 'user_retention', 'mart', count(*) FROM (${user_retention})
UNION ALL SELECT 'cross_product_funnel', 'mart', count(*) FROM (${cross_product_funnel})
UNION ALL SELECT 'data_quality_check', 'mart', count(*) FROM (${data_quality_check})
UNION ALL SELECT name, 'mart', row_count FROM (${period_table_counts})
