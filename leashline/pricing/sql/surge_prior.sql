SELECT hour_of_day, day_of_week, avg(surge_multiplier) AS hist_avg_surge
FROM ({{completed_bookings}})
WHERE surge_multiplier IS NOT NULL
GROUP BY hour_of_day, day_of_week
