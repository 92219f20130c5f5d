ORDER BY transfer_updated_time DESC NULLS LAST, sender_id DESC NULLS LAST,
    receiver_id DESC NULLS LAST, token_id DESC NULLS LAST, amount DESC NULLS LAST,
    status DESC NULLS LAST, transfer_created_time DESC NULLS LAST
