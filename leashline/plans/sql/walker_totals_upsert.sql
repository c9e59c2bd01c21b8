SELECT user_id, w.total_walks AS previous_total, count(DISTINCT booking_id) AS total_walks,
       count(DISTINCT booking_id) <> w.total_walks AS changed
FROM walkers w LEFT JOIN ({{completed_bookings}}) ON walker_id = user_id
GROUP BY user_id, w.total_walks
