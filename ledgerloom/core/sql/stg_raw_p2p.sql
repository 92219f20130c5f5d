SELECT * RENAME (
    amount AS amount_raw,
    transfer_created_time AS transfer_created_time_raw,
    transfer_updated_time AS transfer_updated_time_raw
)
FROM raw_p2p_transfers
