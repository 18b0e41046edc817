SELECT stay.*, version.* EXCLUDE (property_id)
FROM $stays AS stay
LEFT JOIN $keyed_versions AS version
    ON stay.property_id = version.property_id AND valid_from <= check_in_date AND check_in_date < valid_to
