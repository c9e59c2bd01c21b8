SELECT count(*) AS completed_bookings,
       100 * avg(is_peak_hour) AS peak_pct,
       avg(final_price) FILTER (is_peak_hour = 1) AS peak_avg_price,
       avg(final_price) FILTER (is_peak_hour = 0) AS offpeak_avg_price
FROM ({{completed_bookings}})
