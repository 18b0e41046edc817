SELECT channel_code, strftime(check_in_date, '%Y-%m') AS month, count(*) AS n, count(DISTINCT guest_id) AS guests
FROM $stays
WHERE channel_code IS NOT NULL AND check_in_date IS NOT NULL AND guest_id IS NOT NULL
GROUP BY CUBE (channel_code, month)
