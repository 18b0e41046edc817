SELECT strftime(day, '%Y%m%d')::INTEGER AS date_key
FROM generate_series(DATE '2020-01-01', DATE '2029-12-31', INTERVAL 1 DAY) AS days(day)
