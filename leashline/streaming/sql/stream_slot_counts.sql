SELECT date_trunc('hour', scheduled_at) AS slot_start, count(*) AS booking_count,
       coalesce(sum(final_price), 0) AS revenue, avg(surge_multiplier) AS avg_surge
FROM (SELECT DISTINCT * FROM ({{completed_bookings}}))
GROUP BY slot_start
