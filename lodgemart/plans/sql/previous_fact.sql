WITH raw_bookings AS (FROM prior_bookings), raw_guests AS (FROM prior_guests), property_captures AS $earlier_captures
FROM $fct_bookings
