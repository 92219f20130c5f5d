-- The typed relations that other statements read: all rows, the latest version of each record, the
-- latest version once the batches are merged, and the dated trades with a positive value.
WITH
    run_time AS (SELECT TIMESTAMPTZ '2025-04-01'),
    trades AS (WITH versions AS (FROM raw_trades) FROM (${typed_trades})),
    transfers AS (WITH versions AS (FROM raw_p2p_transfers) FROM (${typed_transfers})),
    latest_trades AS (
        WITH deliveries AS (FROM raw_trades), versions AS (${newest_trades}) FROM (${typed_trades})
    ),
    latest_transfers AS (
        WITH deliveries AS (FROM raw_p2p_transfers), versions AS (${newest_transfers})
        FROM (${typed_transfers})
    ),
    merged_trades AS (
        WITH
            deliveries AS (
                SELECT * EXCLUDE (batch_date), max(batch_date IS NULL) AS in_raw, min(batch_date) AS first_batch
                FROM (FROM raw_trades UNION ALL BY NAME FROM raw_trade_batches)
                GROUP BY ALL
            ),
            versions AS (${newest_trades})
        SELECT typed.*, if(in_raw, DATE '2025-04-01', first_batch)::TIMESTAMPTZ AS loaded_at_utc
        FROM (${typed_trades}) AS typed JOIN versions USING (trade_id)
    ),
    merged_transfers AS (
        WITH
            deliveries AS (
                SELECT * EXCLUDE (batch_date), max(batch_date IS NULL) AS in_raw, min(batch_date) AS first_batch
                FROM (FROM raw_p2p_transfers UNION ALL BY NAME FROM raw_p2p_batches)
                GROUP BY ALL
            ),
            versions AS (${newest_transfers})
        SELECT typed.*, if(in_raw, DATE '2025-04-01', first_batch)::TIMESTAMPTZ AS loaded_at_utc
        FROM (${typed_transfers}) AS typed JOIN versions USING (transfer_id)
    ),
    volume AS (
        SELECT user_id, token_id, trade_value_usd AS usd, event_ts_utc::DATE AS date,
            strftime(event_ts_utc::DATE, '%Y-%m') AS month_id
        FROM trades
        WHERE event_ts_utc IS NOT NULL AND trade_value_usd > 0
    )
