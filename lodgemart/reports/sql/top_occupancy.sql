FROM $monthly_occupancy ORDER BY occupancy_pct DESC, property_id, month LIMIT 5
