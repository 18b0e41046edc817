WITH stay AS (FROM $stays WHERE guest_id IS NOT NULL AND check_in_date IS NOT NULL),
favourite AS (
    SELECT guest_id, channel_code AS main_channel
    FROM stay
    WHERE channel_code IS NOT NULL
    GROUP BY guest_id, channel_code
    QUALIFY row_number() OVER (PARTITION BY guest_id ORDER BY count(*) DESC, channel_code) = 1
)
SELECT *, rank() OVER (ORDER BY net_revenue DESC) AS revenue_rank
FROM (
    SELECT guest_id, count(*) AS bookings, min(check_in_date) AS first_check_in, max(check_in_date) AS last_check_in,
           coalesce(sum(net_revenue), 0) AS net_revenue
    FROM stay
    GROUP BY ALL
)
LEFT JOIN favourite USING (guest_id)
