SELECT booking_id, booking_status = 'cancelled' AS cancelled
FROM $stg_bookings JOIN $unrepeated_ids USING (booking_id)
WHERE booking_status IN ('confirmed', 'completed', 'cancelled')
  AND year(created_at) >= 2026 AND check_in_date IS NOT NULL
