SELECT booking_id, net_revenue FROM $priced_bookings WHERE net_revenue < 0
