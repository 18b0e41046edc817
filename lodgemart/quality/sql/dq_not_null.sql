SELECT *
FROM unnest(['booking_id', 'property_id', 'channel_code']) AS required(column_name), $stg_bookings
WHERE CASE column_name WHEN 'booking_id' THEN booking_id
                       WHEN 'property_id' THEN property_id ELSE channel_code END IS NULL
