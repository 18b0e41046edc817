SELECT updated_at::DATE AS event_date, channel_code, count(*) AS messages,
       count(*) FILTER (booking_status = 'cancelled') AS cancellations,
       count(*) FILTER (received_at - updated_at > INTERVAL 72 HOUR) AS late_messages
FROM $messages
WHERE updated_at IS NOT NULL
GROUP BY ALL
