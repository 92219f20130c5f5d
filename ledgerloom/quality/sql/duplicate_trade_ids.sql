WITH
    variants AS (SELECT *, count(*) AS copies FROM raw_trades WHERE trade_id IS NOT NULL GROUP BY ALL),
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY trade_id ORDER BY trade_updated_time DESC NULLS LAST) AS age
        FROM variants
    )
SELECT trade_id,
    sum(copies)::BIGINT AS row_count,
    count(*) AS distinct_rows,
    min(trade_created_time)::DATE AS snapshot_date,
    CASE WHEN count(*) = 1 THEN 'copy' WHEN count(*) FILTER (age = 1) > 1 THEN 'conflict' ELSE 'versions' END
        AS kind
FROM ranked
GROUP BY trade_id
HAVING row_count > 1
