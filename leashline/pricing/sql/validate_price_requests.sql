WITH defaulted AS (
    SELECT DISTINCT request_id, hour_of_day, day_of_week, month, coalesce(service_type, 'walk_30') AS service_type,
           coalesce(zip_hour_demand, 1) AS zip_hour_demand
    FROM price_requests
),
checked AS (
    SELECT *, concat_ws(',', if(hour_of_day BETWEEN 0 AND 23, NULL, 'hour_of_day'),
                             if(day_of_week BETWEEN 0 AND 6, NULL, 'day_of_week'),
                             if(month BETWEEN 1 AND 12, NULL, 'month'),
                             if(service_type IN (SELECT service_type FROM service_catalog), NULL, 'service_type'),
                             if(zip_hour_demand BETWEEN 1 AND 20, NULL, 'zip_hour_demand')) AS errors
    FROM defaulted
)
SELECT * EXCLUDE (errors), errors = '' AS is_valid, errors FROM checked
