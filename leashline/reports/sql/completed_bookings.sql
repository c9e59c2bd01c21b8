SELECT *, strftime(scheduled_at, '%Y-%m') AS year_month, scheduled_at::DATE AS slot_date
FROM bookings
WHERE status = 'completed'
