-- For a lateral join: the four periods that hold `date`.
SELECT unnest(['daily', 'weekly', 'monthly', 'lifetime']) AS period_type,
    unnest([date::VARCHAR, strftime(date, '%G-%V'), strftime(date, '%Y-%m'), 'all_time']) AS period_id
