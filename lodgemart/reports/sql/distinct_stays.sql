SELECT booking_id, property_id, check_in_date AS check_in, check_out_date AS check_out, min(created_at) AS booked_at
FROM $stays
WHERE booking_id IS NOT NULL AND property_id IS NOT NULL AND nights > 0
GROUP BY ALL
ORDER BY booked_at NULLS LAST, booking_id, check_in, check_out
