WITH lines AS (
    SELECT DISTINCT * FROM bookings
    UNION ALL BY NAME
    SELECT parsed.* EXCLUDE (reject_reason), exported_at
    FROM ({{ingest_booking_csv}}) parsed JOIN booking_feed USING (line_id)
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY booking_id, exported_at ORDER BY line_id DESC) = 1
),
compared AS (
    SELECT *, CASE WHEN row_number() OVER in_time > 1 THEN concat_ws(',',
               if(client_id IS DISTINCT FROM lag(client_id) OVER in_time, 'client_id', NULL),
               if(walker_id IS DISTINCT FROM lag(walker_id) OVER in_time, 'walker_id', NULL),
               if(pet_id IS DISTINCT FROM lag(pet_id) OVER in_time, 'pet_id', NULL),
               if(service_type IS DISTINCT FROM lag(service_type) OVER in_time, 'service_type', NULL),
               if(scheduled_at IS DISTINCT FROM lag(scheduled_at) OVER in_time, 'scheduled_at', NULL),
               if(duration_min IS DISTINCT FROM lag(duration_min) OVER in_time, 'duration_min', NULL),
               if(zip IS DISTINCT FROM lag(zip) OVER in_time, 'zip', NULL),
               if(lat IS DISTINCT FROM lag(lat) OVER in_time, 'lat', NULL),
               if(lng IS DISTINCT FROM lag(lng) OVER in_time, 'lng', NULL),
               if(base_price IS DISTINCT FROM lag(base_price) OVER in_time, 'base_price', NULL),
               if(surge_multiplier IS DISTINCT FROM lag(surge_multiplier) OVER in_time, 'surge_multiplier', NULL),
               if(final_price IS DISTINCT FROM lag(final_price) OVER in_time, 'final_price', NULL),
               if(status IS DISTINCT FROM lag(status) OVER in_time, 'status', NULL),
               if(hour_of_day IS DISTINCT FROM lag(hour_of_day) OVER in_time, 'hour_of_day', NULL),
               if(day_of_week IS DISTINCT FROM lag(day_of_week) OVER in_time, 'day_of_week', NULL),
               if(month IS DISTINCT FROM lag(month) OVER in_time, 'month', NULL),
               if(is_peak_hour IS DISTINCT FROM lag(is_peak_hour) OVER in_time, 'is_peak_hour', NULL),
               if(is_weekend IS DISTINCT FROM lag(is_weekend) OVER in_time, 'is_weekend', NULL)
           ) END AS changed_columns
    FROM lines WINDOW in_time AS (PARTITION BY booking_id ORDER BY exported_at NULLS FIRST)
)
SELECT booking_id, (row_number() OVER versions)::INT AS version_no, line_id, exported_at AS valid_from,
       lead(exported_at) OVER versions AS valid_to, status, final_price, changed_columns
FROM compared WHERE changed_columns IS DISTINCT FROM ''
WINDOW versions AS (PARTITION BY booking_id ORDER BY exported_at NULLS FIRST)
