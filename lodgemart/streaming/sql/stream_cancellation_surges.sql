SELECT property_id, updated_at::DATE - days_back::INTEGER AS window_start,
       count(DISTINCT booking_id) AS cancelled_bookings,
       count(DISTINCT booking_id) >= 3 AS is_surge
FROM $messages, range(7) AS offsets(days_back)
WHERE booking_status = 'cancelled' AND booking_id IS NOT NULL AND property_id IS NOT NULL AND updated_at IS NOT NULL
GROUP BY 1, 2
