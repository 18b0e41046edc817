SELECT * EXCLUDE (captured_at) REPLACE (lower(status) AS status) RENAME (name AS property_name)
FROM property_captures
QUALIFY captured_at = max(captured_at) OVER ()
