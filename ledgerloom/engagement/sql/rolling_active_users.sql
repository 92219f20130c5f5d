WITH
    active AS (SELECT DISTINCT user_id, event_date, unnest([activity, 'any']) AS used FROM (${user_events})),
    calendar AS (
        SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS date FROM active
    )
SELECT date, product,
    count(DISTINCT user_id) FILTER (event_date = date) AS users_1d,
    count(DISTINCT user_id) FILTER (event_date > date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d
FROM (SELECT date, unnest(['trade', 'p2p', 'any']) AS product FROM calendar)
    LEFT JOIN active ON used = product AND event_date BETWEEN date - 29 AND date
GROUP BY ALL
