SELECT property_id, nightly_rate AS current_rate, strftime(today + to_months(ahead), '%Y-%m') AS month
FROM $current_properties,
     (SELECT max(captured_at) AS today FROM property_captures),
     unnest([1, 2, 3]) AS coming(ahead)
