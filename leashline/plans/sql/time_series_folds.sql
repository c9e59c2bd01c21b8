WITH numbered AS (
    SELECT 'pricing' AS dataset, row_index, size, scheduled_at AS time, surge_multiplier AS label
    FROM ({{pricing_rows}})
    UNION ALL
    SELECT 'demand', row_number() OVER (ORDER BY slot_date, hour_of_day) - 1, count(*) OVER (),
           slot_date + to_hours(hour_of_day), booking_count
    FROM ({{demand_slots}})
),
members AS (
    SELECT *, row_index >= size - (5 - fold) * (size // 6) AS tests
    FROM (SELECT *, unnest(range(5))::INT AS fold FROM numbered)
    WHERE size >= 6 AND row_index < size - (4 - fold) * (size // 6)
),
compared AS (
    SELECT *, avg(label) FILTER (NOT tests) OVER one_fold AS train_mean,
           count(*) FILTER (NOT tests) OVER one_fold AS train_rows
    FROM members
    WINDOW one_fold AS (PARTITION BY dataset, fold)
)
SELECT dataset, fold, train_rows, count(*) AS test_rows, min(time) AS test_from, max(time) AS test_to, train_mean,
       avg(abs(label - train_mean)) AS baseline_mae, sqrt(avg((label - train_mean) ** 2)) AS baseline_rmse
FROM compared
WHERE tests
GROUP BY dataset, fold, train_rows, train_mean
