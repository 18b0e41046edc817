-- Every id is looked up in every capture, and captures that dispute it are left out.
WITH copies AS (
    SELECT *, count(*) OVER (PARTITION BY property_id, captured_at) AS variants
    FROM (SELECT DISTINCT * FROM property_captures WHERE property_id IS NOT NULL)
), grid AS (
    SELECT *, variants IS NULL AS is_deleted,
           CASE WHEN variants IS NULL THEN 'absent'
                ELSE to_json(row(name, lower(status), nightly_rate::VARCHAR, city, bedrooms))::VARCHAR END AS state
    FROM (SELECT DISTINCT property_id FROM copies)
    CROSS JOIN (SELECT DISTINCT captured_at FROM property_captures)
    LEFT JOIN copies USING (property_id, captured_at)
    WHERE coalesce(variants, 1) = 1
), changes AS (
    SELECT * FROM grid
    QUALIFY state <> lag(state, 1, 'absent') OVER (PARTITION BY property_id ORDER BY captured_at)
)
SELECT change.property_id, live.name AS property_name, lower(live.status) AS status, live.nightly_rate, live.city,
       live.bedrooms, live.created_at, live.updated_at, change.captured_at AS valid_from,
       lead(change.captured_at, 1, TIMESTAMP '9999-12-31')
           OVER (PARTITION BY change.property_id ORDER BY change.captured_at) AS valid_to,
       change.is_deleted
FROM changes AS change
ASOF JOIN (SELECT * FROM changes WHERE NOT is_deleted) AS live
    ON change.property_id = live.property_id AND change.captured_at >= live.captured_at
