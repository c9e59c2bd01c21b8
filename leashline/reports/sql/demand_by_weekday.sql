SELECT d::INT AS day_of_week,
       ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][d + 1] AS day_label,
       count(booking_id) AS bookings,
       d >= 5 AS is_weekend,
       avg(count(booking_id)) OVER (PARTITION BY d >= 5) AS avg_total_per_weekday
FROM range(7) week(d)
LEFT JOIN ({{completed_bookings}}) done ON done.day_of_week = d
GROUP BY d
