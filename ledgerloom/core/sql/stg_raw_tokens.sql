SELECT * FROM raw_tokens
