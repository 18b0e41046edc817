SELECT md5(coalesce(guest_id, '<null>')) AS guest_key, * EXCLUDE (created_at) FROM $stg_guests
