SELECT *, if(silent_until - silent_from > INTERVAL 24 HOUR, 'error', 'warn') AS status
FROM (
    SELECT channel_code, received_at AS silent_from,
           coalesce(lead(received_at) OVER channel, max(received_at) OVER ()) AS silent_until,
           lead(received_at) OVER channel IS NULL AS still_silent
    FROM (SELECT DISTINCT channel_code, received_at FROM $messages)
    WINDOW channel AS (PARTITION BY channel_code ORDER BY received_at)
)
WHERE channel_code IS NOT NULL AND silent_until - silent_from > INTERVAL 12 HOUR
