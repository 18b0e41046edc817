WITH fact AS $previous_fact
FROM (
    SELECT booking_id, 'property_key', property_key FROM fact ANTI JOIN $dim_property USING (property_key)
    UNION ALL SELECT booking_id, 'channel_key', channel_key FROM fact ANTI JOIN $dim_channel USING (channel_key)
    UNION ALL SELECT booking_id, 'guest_key', guest_key FROM fact ANTI JOIN $dim_guest USING (guest_key)
    UNION ALL SELECT booking_id, 'check_in_date_key', check_in_date_key::VARCHAR
              FROM fact ANTI JOIN $calendar_keys ON check_in_date_key = date_key
) AS orphans(booking_id, column_name, key_value)
WHERE key_value IS NOT NULL
