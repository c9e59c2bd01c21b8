SELECT coalesce(sum(final_price), 0) AS total_revenue,
       total_revenue / nullif(count(DISTINCT year_month), 0) AS avg_monthly_revenue
FROM ({{completed_bookings}})
