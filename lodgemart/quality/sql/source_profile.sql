WITH cells AS (
    SELECT 'raw_bookings' AS relation, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_bookings) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_guests', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_guests) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'property_captures', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM property_captures)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT table_name AS relation, column_name, data_type = 'VARCHAR' AS is_text
    FROM information_schema.columns
    WHERE table_name IN ('raw_bookings', 'raw_guests', 'property_captures')
)
SELECT relation, column_name, count(cells.relation) AS row_count, count(cells.relation) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       if(is_text, count(*) FILTER (value = ''), NULL) AS empty_count,
       if(is_text, count(*) FILTER (value <> trim(value, ' ')), NULL) AS padded_count,
       if(is_text, max(length(value)), NULL)::INTEGER AS max_length
FROM declared LEFT JOIN cells USING (relation, column_name)
GROUP BY relation, column_name, is_text
