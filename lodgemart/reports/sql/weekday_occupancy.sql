SELECT city, bedrooms, dayofweek(day)::INTEGER AS day_of_week, isodow(day) > 5 AS is_weekend,
       count(*) AS available_nights, count(booking_id) AS occupied_nights,
       round((10000 * count(booking_id) // count(*)) * 0.01, 1)::DECIMAL(4, 1) AS occupancy_pct
FROM $listing_days
GROUP BY ALL
