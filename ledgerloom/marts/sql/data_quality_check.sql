SELECT *, (FROM run_time) AS loaded_at
FROM (
    SELECT earliest::DATE AS snapshot_date, 'duplicate_trades' AS check_name, count(*) AS cnt
    FROM (SELECT min(event_ts_utc) AS earliest FROM trades GROUP BY trade_id HAVING count(*) > 1)
    GROUP BY ALL
    UNION ALL
    SELECT event_ts_utc::DATE, 'failed_trades', count(*)
    FROM trades WHERE status IS DISTINCT FROM 'FILLED' GROUP BY ALL
    UNION ALL
    SELECT (FROM run_time)::DATE, 'high_value_trades', count(*) FROM (${high_value_trades})
    UNION ALL
    SELECT (FROM run_time)::DATE, 'high_p2p_transfers', count(*) FROM (${high_p2p_transfers})
)
