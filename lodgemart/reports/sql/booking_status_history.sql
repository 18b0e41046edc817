WITH marked AS (
    SELECT *, row_number() OVER booking = 1 OR lag(booking_status) OVER booking IS DISTINCT FROM booking_status AS opens
    FROM $messages
    WHERE booking_id IS NOT NULL AND updated_at IS NOT NULL
    WINDOW booking AS (PARTITION BY booking_id ORDER BY updated_at, message_id)
), periods AS (
    SELECT booking_id, period_no, booking_status, min(updated_at) AS valid_from, count(*) AS messages
    FROM (
        SELECT *,
               sum(opens::INTEGER) OVER (PARTITION BY booking_id ORDER BY updated_at, message_id)::INTEGER AS period_no
        FROM marked
    )
    GROUP BY ALL
)
SELECT *, lead(valid_from) OVER (PARTITION BY booking_id ORDER BY period_no) AS valid_to FROM periods
