WITH
    calendar AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day FROM volume)
SELECT day AS date, token_id, fsum(usd) AS volume_30d_usd,
    volume_30d_usd / sum(volume_30d_usd) OVER (PARTITION BY day) AS share_30d
FROM calendar JOIN volume ON volume.date BETWEEN day - 29 AND day
GROUP BY day, token_id
