WITH versions AS $keyed_versions
SELECT stay.property_id, count(*) AS bookings, sum(nights)::BIGINT AS nights,
       sum(nights * stay.nightly_rate) AS value_at_check_in, sum(nights * booked.nightly_rate) AS value_at_booking,
       sum(nights * today.nightly_rate) AS value_today
FROM $located_stays AS stay
JOIN versions AS today ON today.property_id = stay.property_id AND today.is_current
LEFT JOIN versions AS booked
    ON booked.property_id = stay.property_id AND booked.valid_from <= created_at AND created_at < booked.valid_to
WHERE nights > 0
GROUP BY ALL
