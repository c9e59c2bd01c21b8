SELECT hour_of_day, hour_of_day || ':00' AS hour_label, surge, final_price,
       CASE WHEN hour_of_day IN (7, 8, 9, 17, 18, 19) THEN 'peak' WHEN surge >= 1.10 THEN 'medium' ELSE 'standard' END
           AS band
FROM ({{price_schedule}})
WHERE day_of_week = 0 AND service_type = 'walk_30'
