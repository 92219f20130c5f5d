SELECT trade_id, user_id, token_id,
    upper(regexp_replace(side, ${outer_white_space}, '', 'g')) AS side,
    price_usd AS price_usd_raw,
    quantity AS quantity_raw,
    upper(regexp_replace(status, ${outer_white_space}, '', 'g')) AS status,
    trade_created_time AS trade_created_time_raw,
    trade_updated_time AS trade_updated_time_raw
FROM raw_trades
