WITH demand AS (
    SELECT true AS trains, hour_of_day, day_of_week, month, year FROM ({{demand_features}}) WHERE split = 'train'
    UNION ALL SELECT false, hour_of_day, day_of_week, month, year FROM ({{validate_demand_requests}}) WHERE is_valid
),
pricing AS (
    SELECT true AS trains, hour_of_day, day_of_week, month, service_type, zip_hour_demand
    FROM ({{pricing_rows}}) WHERE split = 'train'
    UNION ALL SELECT false, hour_of_day, day_of_week, month, service_type, zip_hour_demand
    FROM ({{validate_price_requests}}) WHERE is_valid
),
cells AS (
    SELECT 'demand' AS model, trains, unnest(['hour_of_day', 'day_of_week', 'month', 'year']) AS feature,
           unnest([hour_of_day, day_of_week, month, year])::VARCHAR AS value
    FROM demand
    UNION ALL
    SELECT 'pricing', trains, unnest(['hour_of_day', 'day_of_week', 'month', 'zip_hour_demand', 'service_type']),
           unnest([hour_of_day, day_of_week, month, zip_hour_demand]::VARCHAR[] || [service_type])
    FROM pricing
),
counts AS (
    SELECT model, feature, value, count(*) FILTER (trains) AS train_rows, count(*) FILTER (NOT trains) AS request_rows
    FROM cells GROUP BY ALL
),
shares AS (
    SELECT *, train_rows / nullif(sum(train_rows) OVER one, 0) AS train_share,
           request_rows / nullif(sum(request_rows) OVER one, 0) AS request_share, train_rows = 0 AS is_unseen
    FROM counts WINDOW one AS (PARTITION BY model, feature)
)
SELECT *, sum(abs(train_share - request_share)) OVER (PARTITION BY model, feature) / 2 AS drift FROM shares
