SELECT avg(rating) AS avg_rating,
       100.0 * count(*) FILTER (sentiment_label = 'positive') / nullif(count(*), 0) AS positive_pct,
       100.0 * count(*) FILTER (sentiment_label = 'negative') / nullif(count(*), 0) AS negative_pct
FROM reviews
