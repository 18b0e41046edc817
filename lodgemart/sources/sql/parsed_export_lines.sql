WITH split AS (
    SELECT *, regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') AS is_well_quoted,
           [nullif(if(part[2] = '"', replace(part[3:-2], '""', '"'), part[2:]), '')
            FOR part IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^",]*)')] AS f
    FROM booking_export_lines
    WHERE line_no > 1
), typed AS (
    SELECT *,
           [if(regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001', TRY_CAST(text AS DATE), NULL)
            FOR text IN f] AS days,
           [if(regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?') AND text >= '0001',
               TRY_CAST(text AS TIMESTAMP), NULL)
            FOR text IN f] AS times,
           if(regexp_full_match(f[8], '-?\d+(\.\d+)?'),
              TRY_CAST(round(TRY_CAST(regexp_extract(f[8], '-?\d+(\.\d{1,3})?') AS DECIMAL(38, 3)), 2)
                       AS DECIMAL(12, 2)),
              NULL) AS amount
    FROM split
)
SELECT line_id, file_name, line_no, f[1] AS booking_id, f[2] AS property_id, f[3] AS guest_id, f[4] AS channel,
       f[5] AS status, days[6] AS check_in, days[7] AS check_out, amount AS gross_amount, f[9] AS currency,
       times[10] AS created_at, times[11] AS updated_at,
       CASE WHEN NOT is_well_quoted THEN 'quoting'
            WHEN len(f) <> 11 THEN 'field_count'
            WHEN f[6] IS NOT NULL AND days[6] IS NULL THEN 'check_in'
            WHEN f[7] IS NOT NULL AND days[7] IS NULL THEN 'check_out'
            WHEN f[8] IS NOT NULL AND amount IS NULL THEN 'gross_amount'
            WHEN f[10] IS NOT NULL AND times[10] IS NULL THEN 'created_at'
            WHEN f[11] IS NOT NULL AND times[11] IS NULL THEN 'updated_at' END AS reason
FROM typed
