SELECT strftime(scheduled_at, '%Y-%m') AS year_month, count(*) AS bookings,
       count(*) FILTER (status = 'completed') AS completed, count(*) FILTER (status = 'cancelled') AS cancelled,
       coalesce(sum(final_price) FILTER (status = 'completed'), 0) AS revenue
FROM ({{current_feed_versions}})
GROUP BY year_month
