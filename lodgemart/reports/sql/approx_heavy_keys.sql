SELECT column_name, key_value, count(*) AS estimated_rows, (SELECT count(*) FROM raw_bookings) AS total_rows
FROM (SELECT property_id, guest_id FROM raw_bookings) UNPIVOT (key_value FOR column_name IN (property_id, guest_id))
GROUP BY column_name, key_value
HAVING 100 * count(*) > (SELECT count(*) FROM raw_bookings)
