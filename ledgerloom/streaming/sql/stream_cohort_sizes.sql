SELECT cohort_date, cohort_type, count(*) AS cohort_size,
    count(*) FILTER (first_p2p_ts IS NOT NULL AND first_trade_ts IS NOT NULL) AS used_both
FROM (${listed_members})
GROUP BY ALL
