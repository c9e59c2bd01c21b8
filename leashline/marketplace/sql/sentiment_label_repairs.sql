SELECT DISTINCT review_id, rating, sentiment_label AS stored_label,
       CASE WHEN rating >= 4 THEN 'positive' WHEN rating = 3 THEN 'neutral' ELSE 'negative' END AS derived_label,
       upper(derived_label[1]) || derived_label[2:] AS display_label
FROM reviews
WHERE rating IS NOT NULL AND sentiment_label IS DISTINCT FROM derived_label
