WITH
    members AS (${listed_members}),
    last_day AS (SELECT max(event_date) FROM (${user_events}) SEMI JOIN members USING (user_id)),
    durations AS (
        SELECT cohort_type, first_p2p_ts IS NOT NULL AND first_trade_ts IS NOT NULL AS took_up,
            (if(took_up, greatest(first_p2p_ts, first_trade_ts)::DATE, (FROM last_day)) - cohort_date)::INT
                AS day_offset
        FROM members
    ),
    steps AS (
        SELECT cohort_type, day_offset,
            (sum(count(*)) OVER (PARTITION BY cohort_type ORDER BY day_offset DESC))::BIGINT AS at_risk,
            count(*) FILTER (took_up) AS adopted,
            count(*) FILTER (NOT took_up) AS censored
        FROM durations
        GROUP BY cohort_type, day_offset
    )
SELECT *, 1 - product(1 - adopted / at_risk) OVER (PARTITION BY cohort_type ORDER BY day_offset) AS adoption_rate
FROM steps
