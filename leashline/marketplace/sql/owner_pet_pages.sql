SELECT user_id, page, list(pet_id ORDER BY pet_id) AS pet_ids
FROM (
    SELECT user_id, pet_id, (row_number() OVER (PARTITION BY user_id ORDER BY pet_id) + 9) // 10 AS page
    FROM pets JOIN pet_owners ON owner_id = user_id
)
GROUP BY user_id, page
