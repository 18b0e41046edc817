WITH nights AS (FROM $occupied_nights)
SELECT *, booking_id IS NOT NULL AS is_occupied
FROM (SELECT property_key, property_id, city, bedrooms FROM $keyed_versions WHERE is_current AND NOT is_deleted)
CROSS JOIN (
    SELECT unnest(generate_series(min(occupied_date), max(occupied_date), INTERVAL 1 DAY))::DATE AS day FROM nights
)
LEFT JOIN (SELECT * RENAME (occupied_date AS day) FROM nights) USING (property_id, day)
