-- The numbers that the sketches estimate.
SELECT period_type, period_id, token_id, count(DISTINCT user_id) AS active_users
FROM (SELECT *, event_date AS date FROM (${user_events})), LATERAL (${periods_of_date})
GROUP BY ALL
