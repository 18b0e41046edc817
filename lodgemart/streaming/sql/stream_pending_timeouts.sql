WITH used AS (FROM $messages WHERE booking_id IS NOT NULL AND updated_at IS NOT NULL),
request AS (SELECT booking_id, min(updated_at) AS pending_at FROM used WHERE booking_status = 'pending' GROUP BY ALL)
SELECT DISTINCT ON (request.booking_id) request.*, answer.updated_at AS answered_at,
       coalesce(answer.booking_status,
                if((SELECT max(updated_at) FROM used) > pending_at + INTERVAL 24 HOUR, 'timed_out', 'waiting'))
           AS outcome
FROM request
LEFT JOIN used AS answer
    ON answer.booking_id = request.booking_id AND answer.booking_status IN ('confirmed', 'cancelled')
   AND answer.updated_at BETWEEN pending_at AND pending_at + INTERVAL 24 HOUR
ORDER BY answer.updated_at, answer.message_id
