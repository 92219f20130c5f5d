-- Transfer facts of the raw rows in `versions`.
SELECT transfer_id, sender_id, receiver_id, token_id,
    if(regexp_full_match(amount, ${number_pattern}) AND isfinite(parsed), parsed, NULL) AS amount,
    if(status = 'success', 'SUCCESS', status) AS status,
    transfer_created_time AS event_ts_utc,
    transfer_updated_time AS updated_at_utc,
    transfer_created_time AT TIME ZONE 'Asia/Jakarta' AS event_dt_jkt,
    transfer_updated_time AT TIME ZONE 'Asia/Jakarta' AS updated_dt_jkt
FROM (SELECT *, try_cast(amount AS DOUBLE) AS parsed FROM versions)
WHERE transfer_id IS NOT NULL
