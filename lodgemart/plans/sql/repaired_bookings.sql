SELECT booking.*
FROM (
    FROM (SELECT DISTINCT * FROM raw_bookings WHERE booking_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY booking_id) = 1
) AS booking
LEFT JOIN channel_fee_rates ON channel_code = lower(channel)
WHERE property_id IS NOT NULL AND channel IS NOT NULL
  AND (lower(status) IN ('confirmed', 'cancelled', 'pending', 'completed')) IS NOT FALSE
  AND (check_out > check_in) IS NOT FALSE
  AND (round(gross_amount * (1 - coalesce(fee_rate, 0)), 2) >= 0) IS NOT FALSE
