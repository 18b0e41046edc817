SELECT booking_id, nightly_rate AS list_rate, gross_amount::DOUBLE / nights AS actual_price
FROM $located_stays JOIN $unrepeated_ids USING (booking_id)
WHERE nights > 0 AND gross_amount > 0 AND nightly_rate > 0 AND year(check_in_date) >= 2026
