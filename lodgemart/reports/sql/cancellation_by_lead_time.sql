SELECT channel_code,
       list_max([band FOR band IN [0, 7, 30, 90, 180] IF band <= check_in_date - created_at::DATE]) AS lead_from,
       count(*) AS bookings, count(*) FILTER (booking_status = 'cancelled') AS cancelled,
       avg((booking_status = 'cancelled')::INTEGER) AS cancellation_rate,
       coalesce(sum(gross_amount) FILTER (booking_status = 'cancelled'), 0) AS cancelled_gross
FROM $stg_bookings
WHERE booking_status IN ('confirmed', 'completed', 'cancelled') AND check_in_date >= created_at::DATE
GROUP BY 1, 2
