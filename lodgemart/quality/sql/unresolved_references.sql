SELECT lookup_name, missing_value, count(*) AS bookings, sum(gross_amount) AS gross_amount
FROM (
    SELECT 'property', property_id, gross_amount FROM raw_bookings ANTI JOIN property_captures USING (property_id)
    UNION ALL SELECT 'guest', guest_id, gross_amount FROM raw_bookings ANTI JOIN raw_guests USING (guest_id)
    UNION ALL SELECT 'channel', channel_code, gross_amount FROM $stg_bookings
              ANTI JOIN $stg_channels USING (channel_code)
    UNION ALL SELECT 'fee', channel_code, gross_amount FROM $stg_bookings
              ANTI JOIN channel_fee_rates USING (channel_code)
    UNION ALL SELECT 'date', check_in::VARCHAR, gross_amount FROM raw_bookings
              WHERE (year(check_in) BETWEEN 2020 AND 2029) IS NOT TRUE
) AS misses(lookup_name, missing_value, gross_amount)
GROUP BY lookup_name, missing_value
