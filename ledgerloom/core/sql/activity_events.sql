SELECT events.*, coalesce(category, 'unknown') AS token_category
FROM (${all_events}) AS events LEFT JOIN raw_tokens USING (token_id)
