WITH raw_bookings AS $latest_states
SELECT property_id, night AS occupied_date, min(booking_id) AS booking_id, count(*) AS stays
FROM $stay_nights
WHERE property_id IS NOT NULL
GROUP BY ALL
