SELECT * FROM merged_trades
