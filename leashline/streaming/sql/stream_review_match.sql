SELECT b.booking_id, count(review_id) AS timely_reviews,
       first(review_id ORDER BY posted_at, review_id) AS first_review_id,
       first(rating ORDER BY posted_at, review_id) AS first_rating,
       date_sub('minute', scheduled_at, min(posted_at)) AS minutes_to_review
FROM (SELECT DISTINCT * FROM ({{completed_bookings}})) b
LEFT JOIN (SELECT DISTINCT * FROM reviews) r
    ON r.booking_id = b.booking_id
   AND posted_at BETWEEN scheduled_at + INTERVAL 1 HOUR AND scheduled_at + INTERVAL 72 HOURS
GROUP BY b.booking_id, scheduled_at
