WITH
    shares AS (
        SELECT user_id, token_id, fsum(usd) AS token_usd,
            token_usd / sum(token_usd) OVER (PARTITION BY user_id) AS share
        FROM volume
        WHERE user_id IS NOT NULL AND token_id IS NOT NULL
        GROUP BY user_id, token_id
    )
SELECT user_id, count(*) AS tokens, fsum(token_usd) AS volume_usd, fsum(share * share) AS hhi,
    first(token_id ORDER BY share DESC, token_id) AS top_token_id, max(share) AS top_share
FROM shares
GROUP BY user_id
