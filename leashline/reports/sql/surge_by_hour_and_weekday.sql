WITH done AS ({{completed_bookings}})
SELECT 'hour_of_day' AS dimension, hour_of_day AS value, count(*) AS bookings, avg(surge_multiplier) AS avg_surge
FROM done GROUP BY hour_of_day
UNION ALL
SELECT 'day_of_week', day_of_week, count(*), avg(surge_multiplier) FROM done GROUP BY day_of_week
