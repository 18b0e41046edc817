WITH booking AS $fct_bookings, occupancy AS $fct_occupancy_daily, listing AS $dim_property, channel AS $dim_channel,
guest AS $dim_guest, calendar AS $calendar_keys, staged AS $stg_bookings,
key_columns(relation, column_name, keys) AS (
    SELECT unnest(['raw_bookings', 'stg_bookings', 'bookings_enriched']), 'booking_id', list(booking_id)
    FROM raw_bookings
    UNION ALL SELECT unnest(['property_captures', 'stg_properties']), 'property_id', list(property_id)
              FROM $stg_properties
    UNION ALL SELECT unnest(['raw_guests', 'stg_guests']), 'guest_id', list(guest_id) FROM raw_guests
    UNION ALL SELECT 'raw_channels', 'channel_code', list(channel_code) FROM raw_channels
    UNION ALL SELECT unnest(['stg_channels', 'dim_channel']), 'channel_code', list(channel_code) FROM channel
    UNION ALL SELECT 'dim_channel', 'channel_key', list(channel_key) FROM channel
    UNION ALL SELECT 'dim_property', 'property_key', list(property_key) FROM listing
    UNION ALL SELECT 'dim_guest', 'guest_key', list(guest_key) FROM guest
    UNION ALL SELECT 'dim_date', 'date_key', list(date_key::VARCHAR) FROM calendar
    UNION ALL SELECT 'fct_bookings', 'booking_id', list(booking_id) FROM booking
    UNION ALL SELECT 'fct_bookings', 'booking_key', list(booking_key) FROM booking
    UNION ALL SELECT 'fct_occupancy_daily', 'occupancy_key', list(occupancy_key) FROM occupancy
), results(relation, column_name, check_name, failures) AS (
    SELECT relation, column_name, 'not_null', coalesce(len(keys) - list_count(keys), 0) FROM key_columns
    UNION ALL
    SELECT relation, column_name, 'unique', count(value)
    FROM key_columns
    LEFT JOIN (
        SELECT * FROM (SELECT relation, column_name, unnest(keys) AS value FROM key_columns)
        GROUP BY ALL HAVING count(*) > 1
    ) USING (relation, column_name)
    GROUP BY relation, column_name
    UNION ALL SELECT 'stg_bookings', 'property_id', 'not_null', count(*) FROM staged WHERE property_id IS NULL
    UNION ALL SELECT 'stg_bookings', 'channel_code', 'not_null', count(*) FROM staged WHERE channel_code IS NULL
    UNION ALL SELECT 'dim_property', 'property_id', 'not_null', count(*) FROM listing WHERE property_id IS NULL
    UNION ALL SELECT unnest(['stg_bookings', 'fct_bookings']), 'booking_status', 'accepted_values', count(*)
              FROM $dq_accepted_values
    UNION ALL SELECT 'stg_bookings', 'check_out_date', 'stay_order', count(*) FROM $dq_stay_order
    UNION ALL SELECT 'fct_bookings', 'net_revenue', 'non_negative', count(*) FROM $dq_non_negative
    UNION ALL SELECT 'fct_bookings', 'property_key', 'relationships', count(property_key)
              FROM booking ANTI JOIN listing USING (property_key)
    UNION ALL SELECT 'fct_bookings', 'channel_key', 'relationships', count(channel_key)
              FROM booking ANTI JOIN channel USING (channel_key)
    UNION ALL SELECT 'fct_bookings', 'guest_key', 'relationships', count(guest_key)
              FROM booking ANTI JOIN guest USING (guest_key)
    UNION ALL SELECT 'fct_bookings', 'check_in_date_key', 'relationships', count(check_in_date_key)
              FROM booking ANTI JOIN calendar ON check_in_date_key = date_key
    UNION ALL SELECT 'fct_occupancy_daily', 'property_key', 'relationships', count(property_key)
              FROM occupancy ANTI JOIN listing USING (property_key)
    UNION ALL SELECT 'fct_occupancy_daily', 'date_key', 'relationships', count(date_key)
              FROM occupancy ANTI JOIN calendar USING (date_key)
)
SELECT *, failures = 0 AS passed FROM results
