SELECT walker_id, name, rating, count(*) AS walks, coalesce(sum(final_price), 0) AS revenue,
       coalesce(rating < 4.5, false) AS low_rating,
       row_number() OVER (ORDER BY count(*), walker_id) AS position
FROM ({{completed_bookings}}) JOIN walkers ON walker_id = user_id
GROUP BY walker_id, name, rating
