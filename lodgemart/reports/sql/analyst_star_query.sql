SELECT country, city, year(check_in_date)::INTEGER AS year, isodow(check_in_date) > 5 AS is_weekend,
       count(*) AS bookings, sum(nights)::BIGINT AS nights, sum(net_revenue) AS net_revenue
FROM $located_stays
JOIN (SELECT guest_id, min(upper(country)) AS country FROM raw_guests GROUP BY guest_id) USING (guest_id)
WHERE property_key IS NOT NULL AND year(check_in_date) BETWEEN 2020 AND 2029
GROUP BY ALL
