SELECT DISTINCT user_id, region, cohort_type, cohort_date
FROM (${listed_members}) JOIN raw_users USING (user_id)
