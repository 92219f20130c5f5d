SELECT * EXCLUDE (loaded_at_utc) FROM merged_trades
