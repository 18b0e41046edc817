SELECT message_id, booking_id,
       concat_ws(',',
           if(booking_id IS NULL, 'null_booking_id', NULL),
           if(property_id IS NULL, 'null_property_id', NULL),
           if(channel IS NULL, 'null_channel', NULL),
           if(booking_status NOT IN ('confirmed', 'cancelled', 'pending', 'completed'), 'bad_status', NULL),
           if(check_out <= check_in, 'stay_order', NULL),
           if(round(gross_amount * (1 - coalesce(fee_rate, 0)), 2) < 0, 'negative_net', NULL)
       ) AS failed_checks,
       failed_checks = '' AS accepted
FROM $messages LEFT JOIN channel_fee_rates USING (channel_code)
