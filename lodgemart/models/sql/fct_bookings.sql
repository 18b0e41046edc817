SELECT md5(coalesce(booking_id, '<null>')) AS booking_key,
       CASE WHEN check_in_date < valid_to THEN property_key END AS property_key,
       CASE WHEN channel_code IN (SELECT lower(channel_code) FROM raw_channels) THEN md5(channel_code) END
           AS channel_key,
       CASE WHEN guest_id IN (SELECT guest_id FROM raw_guests) THEN md5(guest_id) END AS guest_key,
       CASE WHEN year(check_in_date) BETWEEN 2020 AND 2029 THEN strftime(check_in_date, '%Y%m%d')::INTEGER END
           AS check_in_date_key,
       booking_id, booking_status, nights, gross_amount, channel_fee, net_revenue, updated_at
FROM $priced_bookings AS booking
ASOF LEFT JOIN $keyed_versions AS version
    ON booking.property_id = version.property_id AND booking.check_in_date::TIMESTAMP >= version.valid_from
