SELECT *, row_number() OVER (PARTITION BY city, year ORDER BY net_revenue DESC, property_id)::INTEGER AS place
FROM (
    SELECT city, year(check_in_date)::INTEGER AS year, property_id, count(*) AS bookings,
           sum(net_revenue) AS net_revenue
    FROM $located_stays
    WHERE property_key IS NOT NULL AND gross_amount IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 3
