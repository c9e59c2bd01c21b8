WITH asked AS (
    SELECT row_number() OVER (ORDER BY service_type, slot) AS request_id, service_type, 4 AS month,
           (slot // 15)::INT AS day_of_week, (6 + slot % 15)::INT AS hour_of_day, 1 AS zip_hour_demand
    FROM (SELECT service_type, unnest(range(105)) AS slot FROM service_catalog)
)
SELECT month, day_of_week, hour_of_day, service_type, surge, final_price FROM ({{model_prices}})
