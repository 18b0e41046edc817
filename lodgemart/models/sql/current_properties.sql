SELECT * EXCLUDE (valid_to, is_current, is_deleted)
FROM $keyed_versions
QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY valid_from DESC) = 1 AND NOT is_deleted
