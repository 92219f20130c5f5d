WITH
    calendar AS (
        SELECT extract_date, row_number() OVER by_date AS number, lead(extract_date) OVER by_date AS next
        FROM (SELECT DISTINCT extract_date FROM raw_user_extracts)
        WINDOW by_date AS (ORDER BY extract_date)
    ),
    listings AS (
        SELECT DISTINCT ON (user_id, extract_date) *
        FROM raw_user_extracts JOIN calendar USING (extract_date)
        WHERE user_id IS NOT NULL
        ORDER BY region DESC NULLS LAST, signup_date DESC NULLS LAST
    ),
    runs AS (
        SELECT *, number - row_number() OVER (PARTITION BY user_id, region, signup_date ORDER BY number) AS run
        FROM listings
    )
SELECT user_id, region, signup_date, min(extract_date) AS valid_from, last(next ORDER BY number) AS valid_to
FROM runs
GROUP BY user_id, region, signup_date, run
