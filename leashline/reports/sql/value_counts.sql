WITH cells AS (
    SELECT 'status' AS column_name, status AS value, 0 AS scale_point FROM bookings
    UNION ALL SELECT 'service_type', service_type, 0 FROM bookings
    UNION ALL SELECT 'rating', rating::VARCHAR, rating FROM reviews
    UNION ALL SELECT 'sentiment_label', sentiment_label, 0 FROM reviews
)
SELECT column_name, value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY scale_point, count(*) DESC, value)::INT AS position
FROM cells
WHERE value IS NOT NULL
GROUP BY column_name, value, scale_point
