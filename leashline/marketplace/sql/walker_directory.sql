SELECT user_id, name, email, zip, rating, total_walks,
       name IS NOT NULL AND email IS NOT NULL AND zip IS NOT NULL AND rating IS NOT NULL AS is_complete
FROM walkers
