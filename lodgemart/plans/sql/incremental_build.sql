WITH stored AS $previous_keyed_fact,
selected AS (
    SELECT raw_bookings.*
    FROM raw_bookings, (SELECT max(updated_at) - INTERVAL 72 HOUR AS threshold FROM stored)
    WHERE threshold IS NULL OR updated_at >= threshold
), changes AS (WITH raw_bookings AS (FROM selected) FROM $keyed_fact)
FROM changes
UNION ALL
FROM stored WHERE booking_id NOT IN (SELECT booking_id FROM changes)
