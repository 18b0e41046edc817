-- The booking fact of those raw_bookings that have an undisputed id.
WITH undisputed AS (
    FROM (SELECT DISTINCT * FROM raw_bookings WHERE booking_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY booking_id) = 1
)
FROM (WITH raw_bookings AS (FROM undisputed) FROM $fct_bookings)
