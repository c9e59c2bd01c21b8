SELECT DISTINCT review_id, r.booking_id, r.rating, body,
       coalesce(nullif(regexp_extract(w.name, '[^\s\v\x{85}\p{Z}]+'), ''), 'your walker') AS walker_first_name,
       coalesce(nullif(p.name, ''), 'your dog') AS pet_name
FROM reviews r
LEFT JOIN walkers w ON r.walker_id = w.user_id
LEFT JOIN bookings b ON r.booking_id = b.booking_id
LEFT JOIN pets p ON b.pet_id = p.pet_id
