WITH repaired AS $repaired_bookings, raw_bookings AS (FROM repaired),
     raw_guests AS $repaired_guests, raw_channels AS $repaired_channels
SELECT 'fct_bookings' AS relation, count(*) AS row_count, count(booking_id) AS booked_rows,
       sum(net_revenue) AS net_revenue
FROM $fct_bookings
UNION ALL SELECT 'bookings_enriched', count(*), count(booking_id), sum(net_revenue) FROM $bookings_enriched
UNION ALL SELECT 'occupied_nights', count(*), count(booking_id), NULL FROM $occupied_nights
UNION ALL SELECT 'fct_occupancy_daily', count(*), count(booking_id), NULL FROM $listing_days
UNION ALL SELECT unnest(['property_snapshot', 'dim_property']), count(*), NULL, NULL FROM $listing_versions
UNION ALL SELECT 'dim_channel', count(*), NULL, NULL FROM $dim_channel
UNION ALL SELECT 'dim_guest', count(*), NULL, NULL FROM $dim_guest
UNION ALL SELECT 'dim_date', count(*), NULL, NULL FROM $calendar_keys
