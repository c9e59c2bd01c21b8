WITH ids AS (SELECT user_id AS walker_id FROM walkers UNION SELECT walker_id FROM bookings WHERE walker_id IS NOT NULL),
listed AS (
    SELECT *, count(*) OVER (PARTITION BY walker_id) AS matching,
           row_number() OVER (PARTITION BY walker_id ORDER BY scheduled_at DESC, booking_id) AS place
    FROM bookings WHERE status = 'completed'
    QUALIFY place <= 50
)
SELECT ids.walker_id, coalesce(place, 0)::INT AS position, user_id IS NOT NULL AS found, name, rating,
       coalesce(matching, 0) AS matching_bookings, booking_id, scheduled_at, service_type, final_price
FROM ids LEFT JOIN listed USING (walker_id) LEFT JOIN walkers ON ids.walker_id = user_id
