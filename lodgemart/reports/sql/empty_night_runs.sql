SELECT property_id, min(day) AS first_night, max(day) AS last_night, count(*)::INTEGER AS nights,
       occupied_before > 0 AND occupied_before < occupied_in_all AS between_stays
FROM (
    SELECT *, count(booking_id) OVER (PARTITION BY property_id ORDER BY day) AS occupied_before,
           count(booking_id) OVER (PARTITION BY property_id) AS occupied_in_all
    FROM $listing_days
)
WHERE NOT is_occupied
GROUP BY property_id, occupied_before, occupied_in_all
