WITH
    ranked AS (
        SELECT 'trade' AS product, trade_id AS id, batch_date, trade_created_time AS created,
            dense_rank() OVER (PARTITION BY trade_id ${newest_trade_first}) AS place
        FROM (FROM raw_trades UNION ALL BY NAME FROM raw_trade_batches)
        UNION ALL
        SELECT 'p2p', transfer_id, batch_date, transfer_created_time,
            dense_rank() OVER (PARTITION BY transfer_id ${newest_transfer_first})
        FROM (FROM raw_p2p_transfers UNION ALL BY NAME FROM raw_p2p_batches)
    ),
    offers AS (
        SELECT product, id, batch_date, count(*) AS delivered, min(place) AS best,
            first(created ORDER BY place)::DATE AS created_on
        FROM ranked
        WHERE batch_date IS NOT NULL
        GROUP BY ALL
    ),
    compared AS (
        SELECT *, (
            SELECT min(place) FROM ranked
            WHERE product = offers.product AND id = offers.id AND coalesce(batch_date < offers.batch_date, true)
        ) AS held
        FROM offers
    )
SELECT product, batch_date,
    sum(delivered)::BIGINT AS delivered_rows,
    sum(if(id IS NULL, delivered, 0))::BIGINT AS null_id_rows,
    count(id) FILTER (held IS NULL) AS inserted_ids,
    count(id) FILTER (best < held) AS updated_ids,
    count(id) FILTER (best >= held) AS ignored_ids,
    count(id) FILTER (held IS NULL AND created_on < batch_date - 1) AS late_ids
FROM compared
GROUP BY ALL
