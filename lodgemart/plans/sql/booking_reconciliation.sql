WITH judged AS (
    SELECT gross_amount, copies,
           CASE WHEN booking_id IS NULL THEN 'null_key'
                WHEN count(*) OVER (PARTITION BY booking_id) > 1 THEN 'repeated_key'
                ELSE concat_ws(',',
                    if(property_id IS NULL, 'null_property_id', NULL),
                    if(channel IS NULL, 'null_channel', NULL),
                    if(lower(status) NOT IN ('confirmed', 'cancelled', 'pending', 'completed'), 'bad_status', NULL),
                    if(check_out <= check_in, 'stay_order', NULL),
                    if(round(gross_amount * (1 - coalesce(fee_rate, 0)), 2) < 0, 'negative_net', NULL)
                ) END AS reason
    FROM (SELECT *, count(*) AS copies FROM raw_bookings GROUP BY ALL)
    LEFT JOIN channel_fee_rates ON channel_code = lower(channel)
)
SELECT CASE WHEN copy_no > 0 THEN 'copy' WHEN reason = '' THEN 'loaded' ELSE reason END AS disposition,
       count(*) AS row_count, coalesce(sum(gross_amount), 0) AS gross_amount
FROM (SELECT *, unnest(range(copies)) AS copy_no FROM judged)
GROUP BY ALL
