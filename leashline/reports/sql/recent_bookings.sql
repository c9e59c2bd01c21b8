WITH entries AS (
    SELECT 'all' AS status_filter, * FROM bookings
    UNION ALL
    SELECT status, * FROM bookings WHERE status IN ('completed', 'cancelled', 'no_show')
)
SELECT status_filter,
       row_number() OVER (PARTITION BY status_filter ORDER BY scheduled_at DESC, booking_id)::INT AS position,
       * EXCLUDE (status_filter)
FROM entries
QUALIFY position <= 50
