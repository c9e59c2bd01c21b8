SELECT year_month, coalesce(sum(final_price), 0) AS revenue, count(*) AS bookings
FROM ({{completed_bookings}})
GROUP BY year_month
