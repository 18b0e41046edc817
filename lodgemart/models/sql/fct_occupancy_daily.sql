SELECT md5(property_key || strftime(day, '-%Y%m%d')) AS occupancy_key, property_key,
       strftime(day, '%Y%m%d')::INTEGER AS date_key, is_occupied, booking_id
FROM $listing_days
