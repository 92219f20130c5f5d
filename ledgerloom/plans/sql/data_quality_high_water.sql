WITH
    stored AS (${first_run} FROM (${data_quality_check})),
    fresh AS (${second_run} FROM (${data_quality_check}))
SELECT DISTINCT ON (snapshot_date, check_name) *
FROM (FROM stored UNION ALL FROM fresh WHERE snapshot_date >= (SELECT max(snapshot_date) FROM stored))
ORDER BY loaded_at DESC
