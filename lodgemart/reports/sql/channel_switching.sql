SELECT from_channel, to_channel, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS move_share,
       avg(gap) AS mean_gap_days
FROM (
    SELECT channel_code AS from_channel, lead(channel_code) OVER guest AS to_channel,
           lead(check_in_date) OVER guest - check_in_date AS gap
    FROM (SELECT DISTINCT guest_id, check_in_date, booking_id, channel_code FROM $stays)
    WHERE COLUMNS(*) IS NOT NULL
    WINDOW guest AS (PARTITION BY guest_id ORDER BY check_in_date, booking_id, channel_code)
)
WHERE to_channel IS NOT NULL
GROUP BY from_channel, to_channel
