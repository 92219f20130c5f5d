SELECT cohort_date, cohort_type, region,
    count(*) AS cohort_size,
    count(*) FILTER (first_p2p_ts <= (cohort_date + 7)::TIMESTAMPTZ) AS did_p2p_7d,
    count(*) FILTER (first_trade_ts <= (cohort_date + 30)::TIMESTAMPTZ) AS did_trade_30d,
    avg(first_trade_ts::DATE - cohort_date) AS avg_days_to_trade
FROM (${listed_members}) JOIN (SELECT DISTINCT user_id, region FROM raw_users) USING (user_id)
GROUP BY ALL
