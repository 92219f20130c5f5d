-- The rows of `summaries` and `shares` that each per-period table holds.
SELECT 'user_trx_summary_' || kind AS name, count(period_id) AS row_count
FROM unnest(['daily', 'weekly', 'monthly', 'lifetime']) AS kinds(kind)
    LEFT JOIN summaries ON period_type = kind
GROUP BY kind
UNION ALL
SELECT 'token_concentration_' || kind, count(period_id)
FROM unnest(['daily', 'weekly', 'monthly']) AS kinds(kind) LEFT JOIN shares ON period_type = kind
GROUP BY kind
