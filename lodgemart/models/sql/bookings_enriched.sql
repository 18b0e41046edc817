SELECT * EXCLUDE (currency, created_at) FROM $priced_bookings
