WITH done AS (
    SELECT *, min(date_trunc('month', slot_date)) OVER (PARTITION BY client_id) AS cohort
    FROM (SELECT DISTINCT * FROM ({{completed_bookings}}))
),
cohorts AS (SELECT cohort, count(DISTINCT client_id) AS cohort_size FROM done GROUP BY cohort),
grid AS (
    SELECT *, unnest(range(date_diff('month', cohort, (SELECT max(slot_date) FROM done)) + 1)) AS months_since
    FROM cohorts
)
SELECT strftime(grid.cohort, '%Y-%m') AS cohort_month, months_since::INT AS months_since, cohort_size,
       count(DISTINCT client_id) AS active_clients, active_clients / cohort_size AS retention,
       coalesce(sum(final_price), 0) AS revenue
FROM grid
LEFT JOIN done ON done.cohort = grid.cohort AND date_diff('month', done.cohort, slot_date) = months_since
GROUP BY grid.cohort, months_since, cohort_size
