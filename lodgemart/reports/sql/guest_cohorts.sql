WITH visits AS (
    SELECT guest_id, strftime(min(check_in_date) OVER guest, '%Y-%m') AS cohort_month,
           date_diff('month', min(check_in_date) OVER guest, check_in_date)::INTEGER AS months_since
    FROM $stays
    WHERE guest_id IS NOT NULL AND check_in_date IS NOT NULL
    WINDOW guest AS (PARTITION BY guest_id)
)
SELECT *, guests / cohort_size AS retention
FROM (SELECT cohort_month, months_since, count(DISTINCT guest_id) AS guests FROM visits GROUP BY ALL)
JOIN (SELECT cohort_month, count(DISTINCT guest_id) AS cohort_size FROM visits GROUP BY ALL) USING (cohort_month)
