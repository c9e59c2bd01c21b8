SELECT booking_id, hour_of_day, day_of_week, count(surge_multiplier) OVER earlier AS history_rows,
       coalesce(avg(surge_multiplier) OVER earlier, 1.18) AS hist_avg_surge
FROM (SELECT DISTINCT * FROM ({{completed_bookings}}))
WINDOW earlier AS (
    PARTITION BY hour_of_day, day_of_week ORDER BY slot_date
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
