WITH
    placed AS (
        SELECT *,
            coalesce((SELECT min(region) FROM raw_users WHERE user_id = volume.user_id), 'unknown') AS region,
            coalesce((SELECT min(category) FROM raw_tokens WHERE token_id = volume.token_id), 'unknown')
                AS token_category,
            sum(usd) OVER (PARTITION BY month_id) AS month_usd
        FROM volume
    )
SELECT month_id,
    ['region_category', 'region', 'category', 'total'][grouping(region, token_category) + 1] AS level,
    region, token_category,
    fsum(usd) AS volume_usd,
    count(DISTINCT user_id) AS traders,
    volume_usd / max(month_usd) AS market_share
FROM placed
GROUP BY month_id, CUBE (region, token_category)
