-- Prices for a table `asked`: hour_of_day, day_of_week, month, service_type, zip_hour_demand, request_id.
WITH RECURSIVE design AS (
    SELECT 0 AS model, 1.0 AS alpha, * FROM ({{pricing_rows}}) WHERE split = 'train'
    UNION ALL BY NAME
    SELECT 0 AS model, 'asked' AS split, request_id AS row_index, asked.*, base_price,
           (hour_of_day IN (7, 8, 9, 17, 18, 19))::INT AS is_peak_hour, (day_of_week >= 5)::INT AS is_weekend,
           coalesce(hist_avg_surge, 1.18) AS hist_avg_surge
    FROM asked
    JOIN service_catalog USING (service_type)
    LEFT JOIN ({{surge_prior}}) USING (hour_of_day, day_of_week)
),
{{ridge_fit}}
SELECT * EXCLUDE (final_price), printf('%.4f', least(greatest(predicted, 0.85), 1.35))::DOUBLE AS surge,
       printf('%.2f', base_price * surge)::DOUBLE AS final_price,
       CASE WHEN surge >= 1.25 THEN 'high' WHEN surge >= 1.10 THEN 'medium' ELSE 'standard' END AS pricing_tier
FROM predictions
