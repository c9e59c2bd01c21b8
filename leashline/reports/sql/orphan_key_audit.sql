WITH uses AS (
    SELECT 'bookings.client_id' AS relation, client_id AS id, client_id IN (SELECT user_id FROM pet_owners) AS found
    FROM bookings
    UNION ALL SELECT 'bookings.walker_id', walker_id, walker_id IN (SELECT user_id FROM walkers) FROM bookings
    UNION ALL SELECT 'bookings.pet_id', pet_id, pet_id IN (SELECT pet_id FROM pets) FROM bookings
    UNION ALL SELECT 'reviews.booking_id', booking_id, booking_id IN (SELECT booking_id FROM bookings) FROM reviews
    UNION ALL SELECT 'reviews.client_id', client_id, client_id IN (SELECT user_id FROM pet_owners) FROM reviews
    UNION ALL SELECT 'reviews.walker_id', walker_id, walker_id IN (SELECT user_id FROM walkers) FROM reviews
    UNION ALL SELECT 'gps_traces.booking_id', booking_id, booking_id IN (SELECT booking_id FROM bookings)
              FROM gps_traces
    UNION ALL SELECT 'gps_traces.walker_id', walker_id, walker_id IN (SELECT user_id FROM walkers) FROM gps_traces
    UNION ALL SELECT 'pets.owner_id', owner_id, owner_id IN (SELECT user_id FROM pet_owners) FROM pets
),
relations AS (
    SELECT unnest(['bookings.client_id', 'bookings.walker_id', 'bookings.pet_id', 'reviews.booking_id',
                   'reviews.client_id', 'reviews.walker_id', 'gps_traces.booking_id', 'gps_traces.walker_id',
                   'pets.owner_id']) AS relation
)
SELECT r.relation, count(u.relation) AS child_rows, count(u.relation) - count(id) AS null_rows,
       count(id) FILTER (NOT found) AS orphan_rows, count(DISTINCT id) FILTER (NOT found) AS orphan_keys
FROM relations r LEFT JOIN uses u ON r.relation = u.relation
GROUP BY r.relation
