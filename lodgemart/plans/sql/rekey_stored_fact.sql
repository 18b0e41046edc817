SELECT booking_id, old.property_key AS old_property_key, new.property_key AS new_property_key,
       old.guest_key AS old_guest_key, new.guest_key AS new_guest_key
FROM $previous_keyed_fact AS old
JOIN (WITH raw_bookings AS (FROM prior_bookings) FROM $keyed_fact) AS new USING (booking_id)
WHERE old.property_key IS DISTINCT FROM new.property_key OR old.guest_key IS DISTINCT FROM new.guest_key
