WITH checked AS (
    SELECT *, concat_ws(',', if(hour_of_day BETWEEN 0 AND 23, NULL, 'hour_of_day'),
                             if(day_of_week BETWEEN 0 AND 6, NULL, 'day_of_week'),
                             if(month BETWEEN 1 AND 12, NULL, 'month')) AS errors
    FROM demand_requests
)
SELECT DISTINCT request_id, hour_of_day, day_of_week, month, coalesce(year, 2025) AS year,
       errors = '' AS is_valid, errors
FROM checked
