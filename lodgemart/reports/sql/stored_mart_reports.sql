WITH repaired AS $repaired_bookings, raw_bookings AS (FROM repaired), raw_channels AS $repaired_channels
SELECT 'revenue_by_channel' AS report, * FROM $revenue_by_channel
UNION ALL BY NAME SELECT 'monthly_occupancy' AS report, * FROM $monthly_occupancy
UNION ALL BY NAME SELECT 'revenue_by_rate_version' AS report, * FROM $revenue_by_rate_version
