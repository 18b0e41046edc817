WITH initial AS (
    FROM (SELECT DISTINCT * FROM main.raw_bookings) QUALIFY count(*) OVER (PARTITION BY booking_id) = 1
), raw_bookings AS (
    FROM (FROM initial UNION ALL BY NAME FROM booking_feed)
    WHERE booking_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY booking_id ORDER BY updated_at DESC NULLS LAST, message_id DESC NULLS LAST
    ) = 1
)
FROM $fct_bookings
