WITH winners AS ({{current_feed_versions}})
SELECT * EXCLUDE (line_id), if(booking_id IN (SELECT booking_id FROM bookings), 'updated', 'inserted') AS origin, line_id
FROM winners
UNION ALL
SELECT DISTINCT *, 'kept', NULL FROM bookings WHERE booking_id NOT IN (SELECT booking_id FROM winners)
