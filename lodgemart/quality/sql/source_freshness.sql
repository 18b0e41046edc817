SELECT as_of, newest, (epoch_us(as_of) - epoch_us(newest)) / 1e6 AS age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 86400 THEN 'error'
            WHEN age_seconds > 43200 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT max(updated_at) AS newest FROM raw_bookings),
     unnest(['2026-07-01 06:00:00', '2026-07-01 12:00:00', '2026-07-01 12:00:01',
             '2026-07-02 00:00:00', '2026-07-02 00:00:01']::TIMESTAMP[]) AS instants(as_of)
