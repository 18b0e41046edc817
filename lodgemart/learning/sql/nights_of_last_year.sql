SELECT property_id, count(*) AS nights
FROM $occupied_nights
WHERE property_id IS NOT NULL AND year(occupied_date) = 2025
GROUP BY ALL
