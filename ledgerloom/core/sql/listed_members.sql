-- Users with a profile and a timed event, with their cohort.
SELECT *
FROM (${first_activity})
WHERE cohort_date IS NOT NULL AND user_id IN (SELECT user_id FROM raw_users)
