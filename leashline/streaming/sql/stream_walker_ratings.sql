SELECT walker_id, count(*) AS reviews, avg(rating) AS avg_rating, count(*) FILTER (rating <= 2) AS negative_reviews,
       avg_rating < 4.5 AS low_rating, max(posted_at) AS last_posted_at,
       last(rating ORDER BY posted_at, review_id) AS last_rating
FROM (SELECT DISTINCT * FROM reviews)
WHERE walker_id IS NOT NULL AND rating BETWEEN 1 AND 5
GROUP BY walker_id
