SELECT relation, captured_at, key_value, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
FROM (
    SELECT 'property_captures', captured_at, property_id, to_json(property_captures) FROM property_captures
    UNION ALL SELECT 'raw_bookings', NULL, booking_id, to_json(raw_bookings) FROM raw_bookings
    UNION ALL SELECT 'raw_guests', NULL, guest_id, to_json(raw_guests) FROM raw_guests
    UNION ALL SELECT 'raw_channels', NULL, lower(channel_code), to_json(raw_channels) FROM raw_channels
) AS keyed(relation, captured_at, key_value, whole_row)
GROUP BY ALL
HAVING count(key_value) > 1
