FROM (SELECT DISTINCT * FROM main.raw_guests WHERE guest_id IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY guest_id) = 1
