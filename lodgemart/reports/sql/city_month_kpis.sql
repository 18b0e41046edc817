SELECT *, occupied_nights / available_nights AS occupancy_rate,
       net_revenue::DOUBLE / nullif(occupied_nights, 0) AS average_daily_rate,
       net_revenue::DOUBLE / available_nights AS revenue_per_available_night
FROM (
    SELECT city, strftime(day, '%Y-%m') AS month, count(*) AS available_nights, count(booking_id) AS occupied_nights,
           coalesce(sum(net_revenue), 0) AS net_revenue
    FROM $listing_days LEFT JOIN (SELECT *, stay_date AS day FROM $nightly_revenue) USING (property_id, day)
    GROUP BY ALL
)
