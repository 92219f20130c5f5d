WITH
    users AS (
        SELECT month_id, token_id, user_id, fsum(usd) AS volume_usd,
            volume_usd / sum(volume_usd) OVER (PARTITION BY month_id, token_id) AS token_share
        FROM volume
        WHERE token_id IS NOT NULL
        GROUP BY month_id, token_id, user_id
    )
SELECT month_id, token_id,
    (row_number() OVER (PARTITION BY month_id, token_id ORDER BY volume_usd DESC, user_id))::INT AS trader_rank,
    user_id, volume_usd, token_share
FROM users
WHERE user_id IS NOT NULL
QUALIFY trader_rank <= 10
