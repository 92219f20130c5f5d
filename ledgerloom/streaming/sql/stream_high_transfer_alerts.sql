WITH versions AS (FROM raw_p2p_batches)
SELECT DISTINCT transfer_id, token_id, amount, threshold
FROM (${typed_transfers}) JOIN (${transfer_thresholds}) USING (token_id)
WHERE amount > threshold
