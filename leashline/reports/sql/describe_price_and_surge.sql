WITH done AS ({{completed_bookings}}),
cells AS (
    SELECT 'final_price' AS column_name, final_price AS value FROM done
    UNION ALL SELECT 'surge_multiplier', surge_multiplier FROM done
    UNION ALL SELECT unnest(['final_price', 'surge_multiplier']), NULL
)
SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM cells
GROUP BY column_name
