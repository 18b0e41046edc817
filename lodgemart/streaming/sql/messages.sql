SELECT DISTINCT *, lower(channel) AS channel_code, lower(status) AS booking_status FROM booking_feed
