SELECT as_of, property_id, property_name, status, nightly_rate, city, bedrooms, year(valid_to) = 9999 AS is_current
FROM unnest(['2025-06-01 00:00:00', '2026-03-20 11:59:59', '2026-07-01 06:00:00']::TIMESTAMP[]) AS instants(as_of)
JOIN $listing_versions ON valid_from <= as_of AND as_of < valid_to AND NOT is_deleted
