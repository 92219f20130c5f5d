SELECT * RENAME (signup_date AS signup_date_raw) FROM raw_users
