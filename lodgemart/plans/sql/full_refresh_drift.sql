SELECT booking_id,
       CASE WHEN old.booking_key IS NULL THEN 'missing'
            WHEN new.booking_key IS NULL THEN 'removed' ELSE 'changed' END AS drift,
       CASE WHEN drift = 'changed' THEN concat_ws(',',
           if(old.booking_status IS DISTINCT FROM new.booking_status, 'booking_status', NULL),
           if(old.channel_fee IS DISTINCT FROM new.channel_fee, 'channel_fee', NULL),
           if(old.channel_key IS DISTINCT FROM new.channel_key, 'channel_key', NULL),
           if(old.check_in_date_key IS DISTINCT FROM new.check_in_date_key, 'check_in_date_key', NULL),
           if(old.gross_amount IS DISTINCT FROM new.gross_amount, 'gross_amount', NULL),
           if(old.guest_key IS DISTINCT FROM new.guest_key, 'guest_key', NULL),
           if(old.net_revenue IS DISTINCT FROM new.net_revenue, 'net_revenue', NULL),
           if(old.nights IS DISTINCT FROM new.nights, 'nights', NULL),
           if(old.property_key IS DISTINCT FROM new.property_key, 'property_key', NULL),
           if(old.updated_at IS DISTINCT FROM new.updated_at, 'updated_at', NULL)
       ) END AS changed_columns,
       coalesce(new.net_revenue, 0) - coalesce(old.net_revenue, 0) AS net_revenue_change
FROM $incremental_build AS old
FULL JOIN $keyed_fact AS new USING (booking_id)
WHERE changed_columns IS DISTINCT FROM ''
