-- The latest version of each transfer in `deliveries`.
SELECT *
FROM deliveries
WHERE transfer_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY transfer_id ${newest_transfer_first})
