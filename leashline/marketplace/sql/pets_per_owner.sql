SELECT user_id, ARRAY(SELECT pet_id FROM pets WHERE owner_id = user_id ORDER BY pet_id) AS pet_ids,
       (SELECT count(*) FROM pets WHERE owner_id = user_id) AS pet_count
FROM pet_owners
