SELECT (SELECT count(*) FROM bookings) AS total_bookings,
       count(*) AS completed_bookings,
       printf('%.1f', 100.0 * count(*) / nullif((SELECT count(*) FROM bookings), 0))::DOUBLE AS completion_rate_pct,
       printf('%.2f', coalesce(sum(final_price), 0))::DOUBLE AS total_revenue,
       printf('%.4f', avg(surge_multiplier))::DOUBLE AS avg_surge,
       printf('%.1f', 100 * avg(is_peak_hour))::DOUBLE AS peak_hour_pct,
       printf('%.2f', avg(final_price) FILTER (is_peak_hour = 1))::DOUBLE AS peak_avg_price,
       printf('%.2f', avg(final_price) FILTER (is_peak_hour = 0))::DOUBLE AS offpeak_avg_price,
       printf('%.1f', 100 * (avg(surge_multiplier) - 1))::DOUBLE AS revenue_lift_vs_flat_pct
FROM ({{completed_bookings}})
