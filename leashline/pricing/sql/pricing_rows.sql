SELECT *, avg(surge_multiplier) OVER (PARTITION BY hour_of_day, day_of_week) AS hist_avg_surge,
       row_number() OVER (ORDER BY scheduled_at, booking_id) - 1 AS row_index,
       count(*) OVER () AS size,
       if(row_index < 4 * size // 5, 'train', 'test') AS split
FROM ({{bookings_with_local_demand}})
WHERE surge_multiplier IS NOT NULL
