SELECT booking_id, property_id, guest_id, lower(channel) AS channel_code, lower(status) AS booking_status,
       check_in AS check_in_date, check_out AS check_out_date, gross_amount, upper(currency) AS currency,
       created_at, updated_at
FROM raw_bookings
