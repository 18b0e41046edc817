WITH raw_bookings AS $latest_states
SELECT channel_code, count(*) AS bookings, sum(net_revenue) AS net_revenue FROM $stays GROUP BY ALL
