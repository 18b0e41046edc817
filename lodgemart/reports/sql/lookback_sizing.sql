WITH marks AS (
    SELECT day, (SELECT max(updated_at) FROM booking_feed WHERE received_at < day) AS mark
    FROM (SELECT DISTINCT received_at::DATE AS day FROM booking_feed)
), judged AS (
    SELECT *, mark IS NOT NULL AND (updated_at >= mark - to_days(lookback_days)) IS NOT TRUE AS is_missed
    FROM unnest([0, 1, 2, 3, 7, 14]) AS candidates(lookback_days)
    LEFT JOIN (FROM $messages JOIN marks ON day = received_at::DATE) ON true
)
SELECT lookback_days, count(message_id) AS messages, count(*) FILTER (is_missed) AS missed_messages,
       count(DISTINCT booking_id) FILTER (is_missed) AS missed_bookings
FROM judged
GROUP BY ALL
