SELECT *
FROM ({{table_counts}})
POSITIONAL JOIN (
    SELECT min(scheduled_at)::DATE AS first_date,
           max(scheduled_at)::DATE AS last_date,
           count(*) FILTER (status = 'completed') AS completed_bookings,
           100.0 * completed_bookings / nullif(count(*), 0) AS completed_pct,
           coalesce(sum(final_price) FILTER (status = 'completed'), 0) AS total_revenue,
           count(*) FILTER (is_peak_hour <> 0) AS peak_bookings,
           100.0 * peak_bookings / nullif(count(*), 0) AS peak_pct,
           avg(surge_multiplier) AS avg_surge
    FROM bookings
)
