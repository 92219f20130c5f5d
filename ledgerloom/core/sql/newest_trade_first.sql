ORDER BY trade_updated_time DESC NULLS LAST, user_id DESC NULLS LAST, token_id DESC NULLS LAST,
    side DESC NULLS LAST, price_usd DESC NULLS LAST, quantity DESC NULLS LAST,
    status DESC NULLS LAST, trade_created_time DESC NULLS LAST
