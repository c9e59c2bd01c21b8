SELECT DISTINCT walker_id, user_id IS NOT NULL AS found, name, email, walkers.zip, rating, total_walks
FROM bookings LEFT JOIN walkers ON walker_id = user_id
WHERE walker_id IS NOT NULL
