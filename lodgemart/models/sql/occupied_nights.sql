SELECT DISTINCT ON (property_id, night) property_id, night AS occupied_date, booking_id
FROM $stay_nights
ORDER BY booking_id NULLS LAST
