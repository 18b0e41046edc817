SELECT md5(property_id || '-' || valid_from::VARCHAR) AS property_key, *, year(valid_to) = 9999 AS is_current
FROM (
    SELECT * EXCLUDE (created_at, updated_at)
           REPLACE (lag(valid_to, 1, TIMESTAMP '1900-01-01')
               OVER (PARTITION BY property_id ORDER BY valid_to) AS valid_from)
    FROM $listing_versions
)
