SELECT channel_code, currency, strftime(check_out_date, '%Y-%m') AS month, count(*) AS bookings,
       sum(gross_amount) AS gross_amount, sum(channel_fee) AS channel_fee, sum(net_revenue) AS net_revenue,
       sum(channel_fee + net_revenue - gross_amount) AS rounding_gap
FROM $stays
GROUP BY ALL
