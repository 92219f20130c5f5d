SELECT * FROM (${user_summaries}) WHERE period_type = 'daily'
