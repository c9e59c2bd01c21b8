WITH weighted AS (
    SELECT DISTINCT request_id, base_price, coalesce(zip_factor, 1) AS zip_factor,
           CASE WHEN hour(scheduled_at) BETWEEN 7 AND 9 THEN 1.8
                WHEN hour(scheduled_at) BETWEEN 17 AND 19 THEN 1.5
                WHEN hour(scheduled_at) BETWEEN 11 AND 13 THEN 0.9
                WHEN hour(scheduled_at) BETWEEN 6 AND 20 THEN 0.7
                ELSE 0.05 END::DOUBLE
           * if(isodow(scheduled_at) <= 5, 1.2, 0.8)::DOUBLE
           * CASE WHEN month(scheduled_at) IN (3, 4, 5, 9, 10) THEN 1.3
                  WHEN month(scheduled_at) IN (6, 7, 8) THEN 1.0
                  ELSE 0.75 END::DOUBLE AS demand_weight
    FROM booking_requests JOIN service_catalog USING (service_type)
    WHERE scheduled_at IS NOT NULL
)
SELECT request_id, base_price, demand_weight,
       printf('%.4f', 0.85 + least(greatest(demand_weight * zip_factor / 2, 0), 1) * 0.5)::DOUBLE AS surge_multiplier,
       printf('%.2f', base_price * surge_multiplier)::DOUBLE AS final_price
FROM weighted
