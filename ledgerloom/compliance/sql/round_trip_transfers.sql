WITH kept AS (FROM latest_transfers WHERE status = 'SUCCESS' AND sender_id != receiver_id)
SELECT DISTINCT ON (sent.transfer_id)
    sent.transfer_id, sent.sender_id, sent.receiver_id, sent.token_id, sent.event_ts_utc,
    back.transfer_id AS return_transfer_id, back.event_ts_utc AS return_ts
FROM kept AS sent JOIN kept AS back
    ON back.sender_id = sent.receiver_id AND back.receiver_id = sent.sender_id AND back.token_id = sent.token_id
    AND back.event_ts_utc > sent.event_ts_utc AND back.event_ts_utc <= sent.event_ts_utc + INTERVAL 24 HOURS
ORDER BY return_ts, return_transfer_id
