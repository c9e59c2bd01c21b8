WITH jobs AS (SELECT DISTINCT * FROM bookings),
loyalty AS (
    SELECT walker_id, count(*) AS walks, sum(final_price) AS paid
    FROM jobs WHERE status = 'completed' GROUP BY walker_id, client_id
),
opinions AS (SELECT DISTINCT * FROM reviews)
SELECT user_id AS walker_id,
       (SELECT count(*) FROM jobs j WHERE j.walker_id = user_id) AS bookings,
       (SELECT count(*) FROM jobs j WHERE j.walker_id = user_id AND status = 'completed') AS completed,
       (SELECT count(*) FROM jobs j WHERE j.walker_id = user_id AND status = 'cancelled') AS cancelled,
       (SELECT count(*) FROM jobs j WHERE j.walker_id = user_id AND status = 'no_show') AS no_shows,
       (SELECT coalesce(sum(paid), 0) FROM loyalty l WHERE l.walker_id = user_id) AS revenue,
       (SELECT count(*) FROM loyalty l WHERE l.walker_id = user_id) AS clients,
       (SELECT count(*) FROM loyalty l WHERE l.walker_id = user_id AND walks >= 2) AS repeat_clients,
       (SELECT count(*) FROM opinions o WHERE o.walker_id = user_id) AS reviews,
       (SELECT avg(o.rating) FROM opinions o WHERE o.walker_id = user_id AND o.rating BETWEEN 1 AND 5)
           AS avg_review_rating,
       (SELECT count(DISTINCT booking_id) FROM gps_traces g WHERE g.walker_id = user_id) AS tracked_walks
FROM walkers
