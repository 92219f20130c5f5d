WITH RECURSIVE
    moves AS (
        SELECT *, amount >= quantile_disc(amount, 0.999) OVER (PARTITION BY token_id) AS flagged
        FROM transfers
        WHERE status = 'SUCCESS' AND sender_id IS NOT NULL AND receiver_id IS NOT NULL
            AND token_id IS NOT NULL AND event_ts_utc IS NOT NULL AND amount > 0
    ),
    arrivals(user_id, arrival) AS (
        SELECT receiver_id, event_ts_utc FROM moves WHERE flagged
        UNION
        SELECT receiver_id, event_ts_utc FROM arrivals JOIN moves ON sender_id = user_id AND event_ts_utc > arrival
    )
SELECT user_id, min(arrival) AS reached_ts, user_id IN (SELECT receiver_id FROM moves WHERE flagged) AS direct
FROM arrivals
GROUP BY user_id
