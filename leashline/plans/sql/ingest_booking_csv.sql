WITH lines AS (
    SELECT line_id,
           [nullif(if(raw LIKE '"%"', replace(raw[2:-2], '""', '"'), raw), '')
            FOR raw IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM booking_feed
    WHERE csv_line <> '' AND NOT starts_with(csv_line, 'booking_id,')
),
judged AS (
    SELECT line_id,
           CASE WHEN len(fields) <> 19 THEN 'field_count'
                WHEN list_bool_or([NOT regexp_full_match(x, '[+-]?\d+') OR try_cast(x AS INT) IS NULL
                                   FOR x IN [fields[7]] || fields[15:19] IF x IS NOT NULL])
                  OR list_bool_or([NOT regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                   OR NOT coalesce(isfinite(try_cast(x AS DOUBLE)), false)
                                   FOR x IN fields[9:13] IF x IS NOT NULL])
                  OR fields[6] IS DISTINCT FROM strftime(try_cast(fields[6] AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S')
                    THEN 'bad_value'
                WHEN list_count(list_select(fields, [1, 2, 5, 6, 7, 11, 15, 16, 17, 18, 19])) < 11
                    THEN 'missing_value'
           END AS reject_reason,
           if(reject_reason IS NULL, fields, NULL) AS f
    FROM lines
)
SELECT line_id, reject_reason, f[1] AS booking_id, f[2] AS client_id, f[3] AS walker_id, f[4] AS pet_id,
       f[5] AS service_type, f[6]::TIMESTAMP AS scheduled_at, f[7]::INT AS duration_min, f[8] AS zip,
       f[9]::DOUBLE AS lat, f[10]::DOUBLE AS lng, f[11]::DOUBLE AS base_price, f[12]::DOUBLE AS surge_multiplier,
       f[13]::DOUBLE AS final_price, f[14] AS status, f[15]::INT AS hour_of_day, f[16]::INT AS day_of_week,
       f[17]::INT AS month, f[18]::INT AS is_peak_hour, f[19]::INT AS is_weekend
FROM judged
