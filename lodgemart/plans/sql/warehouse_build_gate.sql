WITH RECURSIVE relations(relation, parents, row_count) AS (
    SELECT 'raw_bookings', []::VARCHAR[], count(*) FROM raw_bookings
    UNION ALL SELECT 'raw_guests', [], count(*) FROM raw_guests
    UNION ALL SELECT 'raw_channels', [], count(*) FROM raw_channels
    UNION ALL SELECT 'property_captures', [], count(*) FROM $stg_properties
    UNION ALL SELECT 'channel_fee_rates', [], count(*) FROM channel_fee_rates
    UNION ALL SELECT 'dim_date', [], count(*) FROM $calendar_keys
    UNION ALL SELECT 'stg_bookings', ['raw_bookings'], count(*) FROM $stg_bookings
    UNION ALL SELECT 'stg_guests', ['raw_guests'], count(*) FROM $stg_guests
    UNION ALL SELECT 'stg_channels', ['raw_channels'], count(*) FROM $stg_channels
    UNION ALL SELECT 'stg_properties', ['property_captures'], count(*) FROM $stg_properties
    UNION ALL SELECT 'property_snapshot', ['stg_properties'], count(*) FROM $listing_versions
    UNION ALL SELECT 'dim_property', ['property_snapshot'], count(*) FROM $dim_property
    UNION ALL SELECT 'dim_guest', ['stg_guests'], count(*) FROM $dim_guest
    UNION ALL SELECT 'dim_channel', ['stg_channels', 'channel_fee_rates'], count(*) FROM $dim_channel
    UNION ALL SELECT 'bookings_enriched', ['stg_bookings', 'channel_fee_rates'], count(*) FROM $bookings_enriched
    UNION ALL SELECT 'occupied_nights', ['bookings_enriched'], count(*) FROM $occupied_nights
    UNION ALL SELECT 'fct_bookings', ['bookings_enriched', 'dim_property', 'dim_channel', 'dim_guest', 'dim_date'],
                     count(*)
              FROM $fct_bookings
    UNION ALL SELECT 'fct_occupancy_daily', ['dim_property', 'occupied_nights', 'dim_date'], count(*) FROM $listing_days
), failing AS (
    SELECT relation, count(*) AS failed FROM $dq_suite WHERE NOT passed GROUP BY relation
), blocked(relation) AS (
    SELECT child.relation FROM relations AS child JOIN failing ON list_contains(child.parents, failing.relation)
    UNION
    SELECT child.relation FROM relations AS child JOIN blocked ON list_contains(child.parents, blocked.relation)
)
SELECT relation, CASE WHEN is_blocked THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END AS outcome,
       if(is_blocked, NULL, coalesce(failed, 0)) AS failed_checks, if(is_blocked, NULL, row_count) AS row_count
FROM relations
LEFT JOIN failing USING (relation)
LEFT JOIN (SELECT relation, true AS is_blocked FROM blocked) USING (relation)
