WITH cells AS (
    SELECT 'bookings' AS table_name, * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM bookings) ON COLUMNS(*))
    UNION ALL SELECT 'gps_traces', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM gps_traces) ON COLUMNS(*))
    UNION ALL SELECT 'reviews', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM reviews) ON COLUMNS(*))
    UNION ALL SELECT 'pet_owners', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM pet_owners) ON COLUMNS(*))
    UNION ALL SELECT 'walkers', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM walkers) ON COLUMNS(*))
    UNION ALL SELECT 'pets', * FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM pets) ON COLUMNS(*))
),
sizes AS (
    SELECT unnest(['bookings', 'gps_traces', 'reviews', 'pet_owners', 'walkers', 'pets']) AS table_name,
           unnest([booking_rows, ping_rows, review_rows, owner_rows, walker_rows, pet_rows]) AS row_count
    FROM ({{table_counts}})
)
SELECT sizes.table_name, column_name, row_count, count(value) AS filled_count,
       count(DISTINCT value) AS distinct_count,
       if(data_type = 'VARCHAR', coalesce(sum(length(value)), 0), NULL)::BIGINT AS text_chars
FROM sizes
JOIN information_schema.columns declared ON declared.table_name = sizes.table_name
LEFT JOIN cells ON cells.table_name = sizes.table_name AND name = column_name AND value <> ''
GROUP BY sizes.table_name, column_name, row_count, data_type
