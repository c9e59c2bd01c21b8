SELECT hour_of_day, (isodow(slot_date) - 1)::INT AS day_of_week, avg(booking_count) AS hist_avg_bookings
FROM ({{demand_slots}})
GROUP BY hour_of_day, day_of_week
