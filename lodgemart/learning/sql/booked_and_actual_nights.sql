WITH known AS (WITH raw_bookings AS (FROM prior_bookings) FROM $occupied_nights)
SELECT property_id, count(*) FILTER (is_june AND is_prior) AS booked_nights,
       count(*) FILTER (is_june AND NOT is_prior) AS actual_nights
FROM (
    SELECT *, strftime(occupied_date, '%Y-%m') = '2026-06' AS is_june
    FROM (SELECT *, true AS is_prior FROM known UNION ALL SELECT *, false FROM $occupied_nights)
)
WHERE property_id IN (SELECT property_id FROM known)
GROUP BY ALL
