SELECT booking_id FROM raw_bookings GROUP BY ALL HAVING count(booking_id) = 1
