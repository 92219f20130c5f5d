WITH
    closing AS (SELECT DISTINCT ON (user_id, token_id) * FROM (${user_token_positions}) ORDER BY date DESC),
    holdings AS (
        SELECT *, net_position / sum(net_position) OVER (PARTITION BY token_id) AS share
        FROM closing
        WHERE net_position > 1e-9 * (total_in + total_out)
    )
SELECT token_id, count(*) AS holders, fsum(net_position) AS held_quantity, fsum(share * share) AS hhi,
    max(share) AS largest_share, list_sum(max(share, 10)) AS top_ten_share
FROM holdings
GROUP BY token_id
