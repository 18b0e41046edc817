SELECT booking.*
FROM $stg_bookings AS booking, (SELECT max(updated_at) - INTERVAL 72 HOUR AS threshold FROM prior_bookings)
WHERE threshold IS NULL OR updated_at >= threshold
