SELECT property_id, occupied_date,
       CASE WHEN count(*) = 2 THEN 'reassigned' WHEN bool_or(is_new) THEN 'taken' ELSE 'freed' END AS change_kind,
       min(booking_id) FILTER (NOT is_new) AS old_booking_id, min(booking_id) FILTER (is_new) AS new_booking_id
FROM (
    SELECT *, true AS is_new FROM $occupied_nights
    UNION ALL
    (WITH raw_bookings AS (FROM prior_bookings) SELECT *, false FROM $occupied_nights)
)
GROUP BY property_id, occupied_date
HAVING count(*) = 1 OR old_booking_id IS DISTINCT FROM new_booking_id
