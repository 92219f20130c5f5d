SELECT *, (FROM run_time) AS loaded_at_utc FROM transfers
