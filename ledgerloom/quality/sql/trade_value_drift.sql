WITH
    bands AS (
        SELECT token_id, date_trunc('month', date) AS month, floor(log10(usd)) AS band, count(*) AS n
        FROM volume
        GROUP BY ALL
    ),
    earlier AS (SELECT * REPLACE (month + INTERVAL 1 MONTH AS month) FROM bands),
    compared AS (
        SELECT coalesce(a.token_id, b.token_id) AS token, coalesce(a.month, b.month) AS start,
            coalesce(a.n, 0) AS rows_now, coalesce(b.n, 0) AS rows_before
        FROM bands AS a FULL JOIN earlier AS b
            ON a.token_id IS NOT DISTINCT FROM b.token_id AND a.month = b.month AND a.band = b.band
    ),
    shares AS (
        SELECT *,
            (rows_now + 0.5::DOUBLE) / sum(rows_now + 0.5::DOUBLE) OVER all_bands AS p,
            (rows_before + 0.5::DOUBLE) / sum(rows_before + 0.5::DOUBLE) OVER all_bands AS q
        FROM compared
        WINDOW all_bands AS (PARTITION BY token, start)
    )
SELECT strftime(start, '%Y-%m') AS month_id, token AS token_id,
    sum(rows_now)::BIGINT AS trade_rows, sum(rows_before)::BIGINT AS previous_rows,
    fsum((p - q) * ln(p / q)) AS stability_index,
    stability_index > 0.25 AND least(trade_rows, previous_rows) >= 100 AS has_drifted
FROM shares
GROUP BY start, token
HAVING trade_rows > 0 AND previous_rows > 0
