SELECT * FROM (${all_events}) WHERE user_id IS NOT NULL AND event_ts_utc IS NOT NULL
