SELECT booking_id, property_id, check_in_date AS check_in, gross_amount, property_key,
       if(is_deleted, 'delisted', 'inactive') AS reason
FROM $located_stays
WHERE is_deleted OR status = 'inactive'
