WITH done AS (SELECT * FROM ({{completed_bookings}}) WHERE regexp_full_match(zip, '[0-9]{5}')),
grid AS (
    SELECT zip, unnest((SELECT generate_series(min(slot_date), max(slot_date), INTERVAL 1 DAY) FROM done))::DATE
                AS slot_date
    FROM (SELECT DISTINCT zip FROM done)
),
daily AS (
    SELECT zip, slot_date, count(booking_id) AS bookings
    FROM grid LEFT JOIN done USING (zip, slot_date)
    GROUP BY zip, slot_date
)
SELECT *, lag(bookings, 7) OVER series AS week_ago,
       if(row_number() OVER series >= 7, avg(bookings) OVER (series ROWS 6 PRECEDING), NULL) AS avg_7d,
       if(row_number() OVER series >= 28, avg(bookings) OVER (series ROWS 27 PRECEDING), NULL) AS avg_28d
FROM daily
WINDOW series AS (PARTITION BY zip ORDER BY slot_date)
