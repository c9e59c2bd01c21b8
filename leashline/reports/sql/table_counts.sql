SELECT (SELECT count(*) FROM bookings) AS booking_rows,
       (SELECT count(*) FROM gps_traces) AS ping_rows,
       (SELECT count(*) FROM reviews) AS review_rows,
       (SELECT count(*) FROM pet_owners) AS owner_rows,
       (SELECT count(*) FROM walkers) AS walker_rows,
       (SELECT count(*) FROM pets) AS pet_rows
