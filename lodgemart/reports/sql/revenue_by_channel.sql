SELECT channel_name, count(*) AS bookings, sum(net_revenue) AS net_revenue
FROM $stays JOIN (SELECT DISTINCT * FROM $stg_channels) USING (channel_code)
GROUP BY ALL
ORDER BY 3 DESC NULLS FIRST
