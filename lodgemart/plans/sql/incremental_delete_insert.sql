WITH stored AS $previous_fact,
changes AS (
    SELECT today.*
    FROM $fct_bookings AS today, (SELECT max(updated_at) - INTERVAL 72 HOUR AS threshold FROM stored)
    WHERE threshold IS NULL OR updated_at >= threshold
)
FROM changes
UNION ALL
FROM stored WHERE NOT EXISTS (FROM changes WHERE changes.booking_id = stored.booking_id)
