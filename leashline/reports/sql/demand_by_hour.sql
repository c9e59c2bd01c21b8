SELECT hour_of_day, hour_of_day || ':00' AS hour_label, count(*) AS bookings,
       hour_of_day IN (7, 8, 9, 17, 18, 19) AS is_peak
FROM ({{completed_bookings}})
GROUP BY hour_of_day
