WITH
    closing AS (
        SELECT 'trade' AS product, trade_id AS id, trade_updated_time::DATE AS date,
            trade_created_time::DATE AS created, status
        FROM (FROM raw_trades UNION ALL BY NAME FROM raw_trade_batches)
        QUALIFY 1 = row_number() OVER (PARTITION BY id, date ${newest_trade_first})
        UNION ALL
        SELECT 'p2p', transfer_id AS id, transfer_updated_time::DATE AS date,
            transfer_created_time::DATE, status
        FROM (FROM raw_p2p_transfers UNION ALL BY NAME FROM raw_p2p_batches)
        QUALIFY 1 = row_number() OVER (PARTITION BY id, date ${newest_transfer_first})
    ),
    states AS (
        SELECT *, lag(is_pending, 1, false) OVER history AS was_pending,
            lead(date) OVER history AS replaced
        FROM (
            SELECT *, upper(regexp_replace(status, ${outer_white_space}, '', 'g'))
                IS NOT DISTINCT FROM 'PENDING' AS is_pending
            FROM closing
            WHERE id IS NOT NULL AND date IS NOT NULL
        )
        WINDOW history AS (PARTITION BY product, id ORDER BY date)
    ),
    calendar AS (
        SELECT product, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS day
        FROM states
        GROUP BY product
    )
SELECT calendar.product, day AS date,
    count(*) FILTER (is_pending) AS pending,
    count(*) FILTER (held.date = day AND is_pending AND NOT was_pending) AS opened,
    count(*) FILTER (held.date = day AND was_pending AND NOT is_pending) AS closed,
    count(*) FILTER (is_pending AND day - created > 7) AS overdue
FROM calendar
LEFT JOIN (FROM states WHERE is_pending OR was_pending) AS held
    ON held.product = calendar.product AND held.date <= day
        AND day < coalesce(replaced, DATE 'infinity')
GROUP BY calendar.product, day
