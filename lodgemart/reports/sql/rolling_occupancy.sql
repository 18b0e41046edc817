SELECT property_id, day AS calendar_date,
       count(booking_id) OVER one_week AS occupied_7, count(booking_id) OVER four_weeks AS occupied_28,
       avg(is_occupied::INTEGER) OVER one_week AS rate_7, avg(is_occupied::INTEGER) OVER four_weeks AS rate_28
FROM $listing_days
WINDOW one_week AS (PARTITION BY property_id ORDER BY day ROWS 6 PRECEDING),
       four_weeks AS (PARTITION BY property_id ORDER BY day ROWS 27 PRECEDING)
