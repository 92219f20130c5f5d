WITH
    listings AS (SELECT user_id, extract_date, max(region) AS region FROM raw_user_extracts GROUP BY ALL),
    placed AS (
        SELECT *, (
            SELECT region FROM listings WHERE user_id = volume.user_id
            ORDER BY extract_date > date, abs(date - extract_date) LIMIT 1
        ) AS listed_region
        FROM volume
    )
SELECT month_id, coalesce(listed_region, 'unknown') AS region, fsum(usd) AS volume_usd,
    count(*) AS trade_rows, count(DISTINCT user_id) AS traders
FROM placed
GROUP BY ALL
