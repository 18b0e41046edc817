SELECT property_id, strftime(occupied_date, '%Y-%m') AS month, count(*) AS listed_days,
       count(booking_id) AS occupied_days,
       round((10000 * count(booking_id) // count(*)) * 0.01, 1)::DECIMAL(4, 1) AS occupancy_pct
FROM $listing_versions
JOIN generate_series(DATE '2024-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS days(occupied_date)
    ON valid_from <= occupied_date AND occupied_date < valid_to
LEFT JOIN $occupied_nights USING (property_id, occupied_date)
WHERE status = 'active' AND NOT is_deleted
GROUP BY ALL
