SELECT level::INT AS level,
       if(level >= 1, done.year_month, 'all') AS year_month,
       if(level >= 2, coalesce(done.zip, 'unknown'), 'all') AS zip,
       if(level >= 3, done.service_type, 'all') AS service_type,
       count(*) AS bookings,
       count(DISTINCT client_id) AS clients,
       coalesce(sum(final_price), 0) AS revenue,
       coalesce(sum(base_price) FILTER (final_price IS NOT NULL), 0) AS flat_revenue,
       avg(surge_multiplier) AS avg_surge
FROM (SELECT *, unnest(range(4)) AS level FROM ({{completed_bookings}})) done
GROUP BY 1, 2, 3, 4
