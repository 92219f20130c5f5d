SELECT * FROM merged_transfers
