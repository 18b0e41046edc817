WITH stays AS (SELECT row_number() OVER () AS stay, * FROM $stays WHERE check_out_date > check_in_date),
nights AS (
    SELECT stay, property_id, booking_id, day, year(day) BETWEEN 2024 AND 2026 AS is_inside,
           coalesce(property_id IN (SELECT property_id FROM $current_properties), false) AS is_listed
    FROM (SELECT *, check_in_date + unnest(range(check_out_date - check_in_date))::INTEGER AS day FROM stays)
), counted AS (
    SELECT property_id, is_listed, count(*) AS booked_nights,
           count(DISTINCT stay) FILTER (NOT is_inside) AS clipped_stays,
           count(*) FILTER (NOT is_inside) AS clipped_nights,
           count(DISTINCT day) FILTER (is_inside) AS covered,
           count(DISTINCT day) FILTER (is_inside AND is_listed AND booking_id IS NOT NULL) AS occupied_nights
    FROM nights
    GROUP BY ALL
)
SELECT property_id, booked_nights, clipped_stays, clipped_nights,
       booked_nights - clipped_nights - covered AS overlap_nights, if(is_listed, 0, covered) AS unlisted_nights,
       if(is_listed, covered - occupied_nights, 0) AS no_id_nights, occupied_nights
FROM counted
