WITH slots AS (
    SELECT *, (isodow(slot_date) - 1)::INT AS day_of_week, month(slot_date)::INT AS month,
           dense_rank() OVER (ORDER BY slot_date) AS day_no
    FROM ({{demand_slots}})
)
SELECT slot_date, hour_of_day, day_of_week, month, year(slot_date)::INT AS year,
       (day_of_week >= 5)::INT AS is_weekend,
       (hour_of_day IN (7, 8, 9, 17, 18, 19))::INT AS is_peak_hour,
       (hour_of_day IN (7, 8, 9))::INT AS is_morning,
       (hour_of_day IN (17, 18, 19))::INT AS is_evening,
       {{cyclic_columns}},
       avg(booking_count) OVER (PARTITION BY hour_of_day, day_of_week) AS hist_avg_bookings,
       booking_count,
       if(day_no <= 4 * max(day_no) OVER () // 5, 'train', 'test') AS split
FROM slots
