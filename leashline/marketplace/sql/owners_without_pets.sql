SELECT user_id, name, email, zip, joined_at
FROM pet_owners
WHERE user_id NOT IN (SELECT owner_id FROM pets)
