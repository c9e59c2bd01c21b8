WITH RECURSIVE history AS ({{pricing_rows}}),
design AS (
    SELECT 1.0 AS alpha, * REPLACE (
               if(year_month < model, 'train', 'test') AS split,
               coalesce(avg(surge_multiplier) FILTER (year_month < model)
                            OVER (PARTITION BY model, hour_of_day, day_of_week), 1.18) AS hist_avg_surge
           )
    FROM (SELECT *, unnest((SELECT list(DISTINCT year_month ORDER BY year_month)[13:] FROM history)) AS model
          FROM history)
    WHERE year_month <= model
),
{{ridge_fit}}
SELECT year_month, train_rows, count(*) AS test_rows, avg(abs(miss)) AS mae, sqrt(avg(miss ** 2)) AS rmse,
       avg(abs(surge_multiplier - intercept)) AS baseline_mae
FROM predictions
GROUP BY year_month, train_rows
