WITH done AS ({{completed_bookings}}),
dates AS (
    SELECT unnest(generate_series(min(slot_date), max(slot_date), INTERVAL 1 DAY))::DATE AS slot_date FROM done
),
grid AS (SELECT slot_date, unnest(range(6, 21))::INT AS hour_of_day FROM dates)
SELECT grid.slot_date, grid.hour_of_day, count(booking_id) AS booking_count
FROM grid LEFT JOIN done ON grid.slot_date = done.slot_date AND grid.hour_of_day = hour(scheduled_at)
GROUP BY grid.slot_date, grid.hour_of_day
