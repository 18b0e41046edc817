SELECT strftime(day, '%Y%m%d')::INTEGER AS date_key, day AS calendar_date, year(day)::INTEGER AS year,
       month(day)::INTEGER AS month, day(day)::INTEGER AS day_of_month, dayofweek(day)::INTEGER AS day_of_week,
       dayname(day) IN ('Saturday', 'Sunday') AS is_weekend
FROM (
    SELECT unnest(generate_series(min(night), max(night), INTERVAL 1 DAY))::DATE AS day FROM $stay_nights
)
