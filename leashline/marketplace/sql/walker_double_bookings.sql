WITH jobs AS (
    SELECT DISTINCT booking_id, walker_id, scheduled_at, scheduled_at + to_minutes(duration_min) AS ends_at
    FROM ({{completed_bookings}})
    WHERE duration_min > 0
)
SELECT a.*, count(*) AS overlap_count
FROM jobs a
JOIN jobs b ON a.walker_id = b.walker_id AND a.booking_id <> b.booking_id
           AND a.scheduled_at < b.ends_at AND b.scheduled_at < a.ends_at
GROUP BY ALL
