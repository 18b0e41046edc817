WITH facts AS (
    SELECT unnest(['first', 'stopped']) AS stage, * FROM $previous_keyed_fact
    UNION ALL
    SELECT 'restarted', * FROM $incremental_build
), stages(stage, versions) AS (
    SELECT 'first', (WITH property_captures AS $earlier_captures SELECT count(*) FROM $listing_versions)
    UNION ALL SELECT 'stopped', NULL
    UNION ALL SELECT 'restarted', (SELECT count(*) FROM $listing_versions)
)
SELECT stage, count(booking_key) AS fact_rows, sum(net_revenue) AS net_revenue, max(updated_at) AS high_water_mark,
       count(DISTINCT property_key) AS property_keys, versions
FROM stages LEFT JOIN facts USING (stage)
GROUP BY stage, versions
