-- Makes the statement that follows see the facts, and the time, of the second run.
WITH
    trades AS (FROM merged_trades),
    transfers AS (FROM merged_transfers),
    run_time AS (SELECT TIMESTAMPTZ '2025-04-04')
