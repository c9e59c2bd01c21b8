SELECT year_month,
       row_number() OVER (ORDER BY year_month)::INT AS position,
       printf('%.2f', revenue)::DOUBLE AS revenue,
       year_month = max(year_month) OVER () AS is_latest
FROM (SELECT * FROM ({{monthly_revenue}}) ORDER BY year_month DESC LIMIT 6)
