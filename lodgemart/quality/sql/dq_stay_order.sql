SELECT booking_id, check_in_date, check_out_date FROM $priced_bookings WHERE nights < 1
