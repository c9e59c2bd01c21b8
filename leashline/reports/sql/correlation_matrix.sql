WITH names AS (
    SELECT unnest(['hour_of_day', 'day_of_week', 'month', 'is_peak_hour', 'is_weekend',
                   'surge_multiplier', 'final_price']) AS name
),
cells AS (
    UNPIVOT (SELECT row_number() OVER () AS line, hour_of_day, day_of_week, month, is_peak_hour, is_weekend,
                    surge_multiplier, final_price
             FROM ({{completed_bookings}}))
    ON COLUMNS(* EXCLUDE (line))
),
measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS pair_rows,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
    FROM cells a JOIN cells b USING (line)
    GROUP BY a.name, b.name
)
SELECT column_a, column_b, coalesce(pair_rows, 0) AS pair_rows, correlation
FROM (SELECT name AS column_a, unnest((SELECT list(name) FROM names)) AS column_b FROM names)
LEFT JOIN measured USING (column_a, column_b)
