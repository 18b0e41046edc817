WITH accepted AS (
    SELECT is_today, booking_id,
           struct_pack(property_id, booking_status := lower(status), check_in, check_out, gross_amount) AS terms
    FROM (SELECT false AS is_today, * FROM prior_bookings UNION SELECT true, * FROM raw_bookings)
    WHERE booking_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY is_today, booking_id) = 1
), compared AS (
    SELECT booking_id, old.terms AS before, new.terms AS after,
           NOT EXISTS (FROM raw_bookings WHERE raw_bookings.booking_id = old.booking_id)
               AND before IS NOT NULL AS has_left,
           after IS NOT NULL AND before IS DISTINCT FROM after AS is_news,
           TIMESTAMP '2026-06-01 00:00:00' AS first_capture, TIMESTAMP '2026-07-01 06:00:00' AS second_capture
    FROM (FROM accepted WHERE NOT is_today) AS old
    FULL JOIN (FROM accepted WHERE is_today) AS new USING (booking_id)
)
SELECT booking_id, unnest(before), first_capture AS valid_from,
       if(has_left OR is_news, second_capture, NULL) AS valid_to, false AS is_deleted
FROM compared WHERE before IS NOT NULL
UNION ALL
SELECT booking_id, unnest(coalesce(after, before)), second_capture, NULL, has_left
FROM compared WHERE has_left OR is_news
