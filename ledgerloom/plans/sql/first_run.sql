-- Makes the statement that follows see the facts of the first run.
WITH trades AS (FROM latest_trades), transfers AS (FROM latest_transfers)
