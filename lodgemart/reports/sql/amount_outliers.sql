SELECT booking_id, property_id, nightly_price,
       quantile_disc(nightly_price, 0.5) OVER (PARTITION BY property_id) AS median_price
FROM (
    SELECT *, round(((gross_amount * 1000)::BIGINT // nights) * 0.001, 2)::DECIMAL(12, 2) AS nightly_price
    FROM $stays
    WHERE property_id IS NOT NULL AND nights > 0 AND gross_amount > 0
)
QUALIFY nightly_price > 3 * median_price OR 3 * nightly_price < median_price
