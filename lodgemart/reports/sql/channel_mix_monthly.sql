SELECT *, bookings / sum(bookings) OVER (PARTITION BY month) AS booking_share,
       net_revenue::DOUBLE / nullif(sum(net_revenue) OVER (PARTITION BY month), 0) AS revenue_share
FROM (
    SELECT strftime(check_in_date, '%Y-%m') AS month, channel_code, count(*) AS bookings,
           sum(net_revenue) AS net_revenue
    FROM $stays
    WHERE check_in_date IS NOT NULL
    GROUP BY ALL
)
