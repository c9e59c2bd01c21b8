SELECT service_type,
       count(*) FILTER (surge >= 1.25) AS high_slots,
       count(*) FILTER (surge >= 1.10 AND surge < 1.25) AS medium_slots,
       count(*) FILTER (surge < 1.10) AS standard_slots,
       floor(100 * high_slots / count(*) + 0.5)::INT AS high_pct,
       floor(100 * medium_slots / count(*) + 0.5)::INT AS medium_pct,
       printf('%.2f', avg(final_price))::DOUBLE AS avg_price
FROM ({{price_schedule}})
GROUP BY service_type
