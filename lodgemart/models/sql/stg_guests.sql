SELECT * REPLACE (lower(email) AS email, upper(country) AS country) FROM raw_guests
