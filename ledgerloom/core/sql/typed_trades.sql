-- Trade facts of the raw rows in `versions`.
WITH
    parsed AS (
        SELECT *,
            CASE WHEN regexp_full_match(COLUMNS('^(price_usd|quantity)$'), ${number_pattern})
                THEN try_cast(COLUMNS('^(price_usd|quantity)$') AS DOUBLE)
            END AS 'parsed_\1'
        FROM versions
    )
SELECT trade_id, user_id, token_id,
    upper(regexp_replace(side, ${outer_white_space}, '', 'g')) AS side,
    if(isfinite(parsed_price_usd), parsed_price_usd, NULL) AS price_usd,
    if(isfinite(parsed_quantity), parsed_quantity, NULL) AS quantity,
    if(isfinite(parsed_price_usd * parsed_quantity), parsed_price_usd * parsed_quantity, NULL)
        AS trade_value_usd,
    upper(regexp_replace(status, ${outer_white_space}, '', 'g')) AS status,
    trade_created_time AS event_ts_utc,
    trade_updated_time AS trade_updated_ts_utc,
    trade_created_time AT TIME ZONE 'Asia/Jakarta' AS event_dt_jkt,
    trade_updated_time AT TIME ZONE 'Asia/Jakarta' AS updated_dt_jkt
FROM parsed
WHERE trade_id IS NOT NULL
