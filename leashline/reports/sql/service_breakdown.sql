SELECT service_type, service_label, count(*) AS bookings,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct,
       coalesce(sum(final_price), 0) AS revenue,
       row_number() OVER (ORDER BY count(*) DESC, service_type)::INT AS position
FROM ({{completed_bookings}})
LEFT JOIN service_catalog USING (service_type)
GROUP BY service_type, service_label
