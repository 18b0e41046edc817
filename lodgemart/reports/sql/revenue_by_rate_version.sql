SELECT property_key, version.property_id, nightly_rate, valid_from::DATE AS valid_from, valid_to::DATE AS valid_to,
       count(booking.property_id) AS bookings, sum(net_revenue) AS net_revenue
FROM $keyed_versions AS version
LEFT JOIN $priced_bookings AS booking
    ON booking.property_id = version.property_id AND valid_from <= check_in_date AND check_in_date < valid_to
GROUP BY ALL
