WITH
    shares AS (
        SELECT period_type, period_id, fsum(usd) AS token_usd,
            token_usd / sum(token_usd) OVER (PARTITION BY period_type, period_id) AS share
        FROM volume, LATERAL (${periods_of_date})
        WHERE period_type != 'lifetime'
        GROUP BY period_type, period_id, token_id
    )
SELECT period_type, period_id, count(*) AS tokens, fsum(token_usd) AS market_volume_usd,
    fsum(share * share) AS hhi, max(share) AS largest_share, list_sum(max(share, 5)) AS top_five_share
FROM shares
GROUP BY ALL
