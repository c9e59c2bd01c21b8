WITH ids(table_name, column_name, row_id) AS (
    SELECT 'pet_owners', 'user_id', user_id FROM pet_owners
    UNION ALL SELECT 'walkers', 'user_id', user_id FROM walkers
    UNION ALL SELECT 'pets', 'pet_id', pet_id FROM pets
    UNION ALL SELECT 'bookings', 'booking_id', booking_id FROM bookings
    UNION ALL SELECT 'gps_traces', 'gps_id', gps_id FROM gps_traces
    UNION ALL SELECT 'reviews', 'review_id', review_id FROM reviews
),
links(table_name, row_id, column_name, parent, value) AS (
    SELECT 'pets', pet_id, 'owner_id', 'pet_owners', owner_id FROM pets
    UNION SELECT 'bookings', booking_id, 'client_id', 'pet_owners', client_id FROM bookings
    UNION SELECT 'bookings', booking_id, 'walker_id', 'walkers', walker_id FROM bookings
    UNION SELECT 'bookings', booking_id, 'pet_id', 'pets', pet_id FROM bookings
    UNION SELECT 'gps_traces', gps_id, 'booking_id', 'bookings', booking_id FROM gps_traces
    UNION SELECT 'gps_traces', gps_id, 'walker_id', 'walkers', walker_id FROM gps_traces
    UNION SELECT 'reviews', review_id, 'booking_id', 'bookings', booking_id FROM reviews
    UNION SELECT 'reviews', review_id, 'client_id', 'pet_owners', client_id FROM reviews
    UNION SELECT 'reviews', review_id, 'walker_id', 'walkers', walker_id FROM reviews
),
dangling AS (
    SELECT * FROM links ANTI JOIN ids ON parent = ids.table_name AND value = ids.row_id WHERE value IS NOT NULL
),
-- A review of a booking of a pet without an owner is as far as a fault can reach.
once_removed AS (
    SELECT * FROM links SEMI JOIN dangling gone ON links.parent = gone.table_name AND links.value = gone.row_id
),
twice_removed AS (
    SELECT * FROM links SEMI JOIN once_removed gone ON links.parent = gone.table_name AND links.value = gone.row_id
),
broken AS (FROM dangling UNION FROM once_removed UNION FROM twice_removed),
zips(table_name, row_id, zip) AS (
    SELECT 'pet_owners', user_id, zip FROM pet_owners
    UNION SELECT 'walkers', user_id, zip FROM walkers
    UNION SELECT 'bookings', booking_id, zip FROM bookings
),
repairs(table_name, row_id, column_name, old_value, new_value) AS (
    SELECT table_name, row_id, 'zip', zip, lpad(zip, 5, '0') FROM zips WHERE regexp_full_match(zip, '[0-9]{1,4}')
    UNION SELECT 'bookings', booking_id, 'status', status, lower(trim(status, ' ')) FROM bookings
    UNION SELECT 'reviews', review_id, 'sentiment_label', sentiment_label, lower(trim(sentiment_label, ' '))
    FROM reviews
    UNION SELECT 'bookings', booking_id, unnest(['hour_of_day', 'day_of_week', 'month', 'is_peak_hour', 'is_weekend']),
                 unnest([hour_of_day, day_of_week, month, is_peak_hour, is_weekend])::VARCHAR,
                 unnest([hour(scheduled_at), isodow(scheduled_at) - 1, month(scheduled_at),
                         (hour(scheduled_at) IN (7, 8, 9, 17, 18, 19))::INT, (isodow(scheduled_at) > 5)::INT])::VARCHAR
    FROM bookings
)
SELECT table_name, row_id, column_name, 'repaired' AS action, old_value, new_value
FROM repairs ANTI JOIN broken USING (table_name, row_id) WHERE old_value <> new_value
UNION ALL SELECT table_name, row_id, column_name, 'quarantined', value, NULL FROM broken
UNION ALL SELECT table_name, row_id, column_name, 'deduplicated', NULL, NULL FROM ids GROUP BY ALL HAVING count(*) > 1
