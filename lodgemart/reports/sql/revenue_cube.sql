SELECT grouping(city, channel_code, year)::INTEGER AS grouping_level, city, channel_code, year, count(*) AS bookings,
       count(DISTINCT guest_id) AS guests, sum(net_revenue) AS net_revenue
FROM (SELECT *, year(check_in_date)::INTEGER AS year FROM $located_stays)
GROUP BY CUBE (city, channel_code, year)
HAVING count(*) > 0
