WITH
    months AS (
        SELECT month_id, list(usd ORDER BY usd DESC) AS volumes
        FROM (SELECT month_id, user_id, fsum(usd) AS usd FROM volume WHERE user_id IS NOT NULL GROUP BY ALL)
        GROUP BY month_id
    )
SELECT month_id, top::INT AS top_percent,
    (top * len(volumes) + 99) // 100 AS traders,
    list_sum(volumes[:traders]) AS volume_usd,
    volume_usd / list_sum(volumes) AS volume_share
FROM months, range(1, 101) AS percents(top)
