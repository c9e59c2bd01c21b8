SELECT count(*) FILTER (day_of_week BETWEEN 0 AND 4) / 5 AS weekday_avg_total,
       count(*) FILTER (day_of_week BETWEEN 5 AND 6) / 2 AS weekend_avg_total
FROM ({{completed_bookings}})
