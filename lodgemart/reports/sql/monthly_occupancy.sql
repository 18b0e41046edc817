SELECT property_id, strftime(day, '%Y-%m') AS month,
       round((10000 * count(booking_id) // count(*)) * 0.01, 1)::DECIMAL(4, 1) AS occupancy_pct
FROM $listing_days
GROUP BY ALL
