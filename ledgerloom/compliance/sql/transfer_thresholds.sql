SELECT token_id, quantile_disc(amount, 0.999) AS threshold
FROM transfers
WHERE event_ts_utc >= (FROM run_time) - INTERVAL 720 HOURS
GROUP BY token_id
