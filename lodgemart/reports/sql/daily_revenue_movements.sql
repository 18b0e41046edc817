WITH sent AS (
    SELECT *, NULL::BIGINT AS message_id, '-infinity'::TIMESTAMP AS received_at
    FROM (SELECT DISTINCT * FROM raw_bookings) QUALIFY count(*) OVER (PARTITION BY booking_id) = 1
    UNION ALL BY NAME FROM booking_feed
), states AS (
    SELECT day, days_back, booking_id,
           if(lower(status) IN ('confirmed', 'completed'), strftime(check_in, '%Y-%m'), NULL) AS month,
           coalesce(round(gross_amount * (1 - coalesce(fee_rate, 0)), 2), 0) AS worth
    FROM (SELECT DISTINCT received_at::DATE AS day, unnest([0, 1]) AS days_back FROM booking_feed)
    JOIN sent ON received_at::DATE <= day - days_back AND booking_id IS NOT NULL
    LEFT JOIN channel_fee_rates ON channel_code = lower(channel)
    QUALIFY row_number() OVER (
        PARTITION BY day, days_back, booking_id ORDER BY updated_at DESC NULLS LAST, message_id DESC NULLS LAST
    ) = 1
), books AS (
    SELECT day, month, max(worth) FILTER (days_back = 0) AS new, max(worth) FILTER (days_back = 1) AS old
    FROM states
    WHERE month IS NOT NULL
    GROUP BY day, month, booking_id
)
SELECT day AS received_date, month,
       count(*) FILTER (old IS NULL) AS gained_stays, count(*) FILTER (new IS NULL) AS lost_stays,
       coalesce(sum(new) FILTER (old IS NULL), 0) AS gained_revenue,
       coalesce(sum(old) FILTER (new IS NULL), 0) AS lost_revenue,
       coalesce(sum(new - old), 0) AS adjusted_revenue, coalesce(sum(new), 0) AS closing_revenue
FROM books
GROUP BY ALL
HAVING bool_or(new IS DISTINCT FROM old)
