-- Token volumes and market shares per day, week and month.
SELECT period_type, period_id, token_id,
    fsum(trade_value_usd) AS total_volume_usd,
    total_volume_usd / nullif(sum(total_volume_usd) OVER (PARTITION BY period_type, period_id), 0)
        AS market_share
FROM (SELECT *, event_ts_utc::DATE AS date FROM trades), LATERAL (${periods_of_date})
WHERE date IS NOT NULL AND trade_value_usd IS NOT NULL AND period_type != 'lifetime'
GROUP BY period_type, period_id, token_id
