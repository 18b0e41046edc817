FROM booking_feed
WHERE booking_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC NULLS LAST, message_id DESC) = 1
