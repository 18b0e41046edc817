SELECT property_id, changed_at, old_rate, new_rate,
       count(booking_id) FILTER (occupied_date < changed_at AND occupied_date >= changed_at - INTERVAL 28 DAY)
           AS nights_before,
       count(booking_id) FILTER (occupied_date >= changed_at AND occupied_date < changed_at + INTERVAL 28 DAY)
           AS nights_after
FROM (
    SELECT new.property_id, new.valid_from AS changed_at, old.nightly_rate AS old_rate, new.nightly_rate AS new_rate
    FROM $listing_versions AS old
    JOIN $listing_versions AS new ON old.property_id = new.property_id AND old.valid_to = new.valid_from
    WHERE old.nightly_rate <> new.nightly_rate AND NOT old.is_deleted AND NOT new.is_deleted
)
LEFT JOIN $occupied_nights USING (property_id)
GROUP BY ALL
