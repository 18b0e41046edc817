SELECT * FROM $priced_bookings WHERE booking_status IN ('confirmed', 'completed')
