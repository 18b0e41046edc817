SELECT booking_status, count(*) AS row_count
FROM $stg_bookings
WHERE booking_status NOT IN ('confirmed', 'cancelled', 'pending', 'completed')
GROUP BY ALL
