WITH RECURSIVE
    links AS (
        SELECT DISTINCT unnest([sender_id, receiver_id]) AS near, unnest([receiver_id, sender_id]) AS far
        FROM transfers
        WHERE status = 'SUCCESS' AND sender_id IS NOT NULL AND receiver_id IS NOT NULL
    ),
    -- Only an account with no smaller neighbour can be the smallest of its cluster.
    reach(origin, user_id) AS (
        SELECT near, near FROM links GROUP BY near HAVING near <= min(far)
        UNION
        SELECT origin, far FROM reach JOIN links ON near = user_id WHERE origin < far
    )
SELECT user_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM reach
GROUP BY user_id
