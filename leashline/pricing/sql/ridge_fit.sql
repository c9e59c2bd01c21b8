-- Part of a WITH RECURSIVE clause. It fits one ridge regression per `model` of a table `design`,
-- whose rows have model, alpha, row_index, split, surge_multiplier, hist_avg_surge and the inputs.
cells AS (
    UNPIVOT (
        SELECT model, row_index, split, hour_of_day, day_of_week, month, is_peak_hour, is_weekend,
               {{cyclic_columns}},
               zip_hour_demand, hist_avg_surge, base_price,
               (service_type = 'overnight')::INT AS svc_overnight,
               (service_type = 'walk_30')::INT AS svc_walk_30,
               (service_type = 'walk_60')::INT AS svc_walk_60
        FROM design
    ) ON COLUMNS(* EXCLUDE (model, row_index, split)) INTO NAME feature VALUE x
),
scaling AS (
    SELECT model, feature, favg(x) AS mean, max(x) - min(x) > 1e-12 AS varies, stddev_pop(x) AS deviation,
           dense_rank() OVER (ORDER BY feature) AS i
    FROM cells WHERE split = 'train' GROUP BY model, feature
),
scaled AS (
    SELECT model, row_index, split, feature, i,
           CASE WHEN varies THEN (x - mean) / deviation WHEN split = 'train' THEN 0 ELSE x - mean END AS z
    FROM cells JOIN scaling USING (model, feature)
),
intercepts AS (
    SELECT model, alpha, favg(surge_multiplier) AS intercept, count(*) AS train_rows
    FROM design WHERE split = 'train' GROUP BY model, alpha
),
-- Column 0 of the normal equations is their right-hand side.
terms AS (
    SELECT model, row_index, i, z FROM scaled WHERE split = 'train'
    UNION ALL
    SELECT model, row_index, 0, surge_multiplier - intercept
    FROM design JOIN intercepts USING (model) WHERE split = 'train'
),
elimination(step, model, i, j, v) AS (
    SELECT 1, model, a.i, b.i, fsum(a.z * b.z) + if(a.i = b.i, alpha, 0)
    FROM terms a JOIN terms b USING (model, row_index) JOIN intercepts USING (model)
    WHERE a.i > 0
    GROUP BY model, alpha, a.i, b.i
    UNION ALL
    SELECT step + 1, model, i, j, if(i = step, v / diagonal, v - in_column * in_row / diagonal)
    FROM (
        SELECT *, max(v) FILTER (i = step AND j = step) OVER (PARTITION BY model) AS diagonal,
               max(v) FILTER (j = step) OVER (PARTITION BY model, i) AS in_column,
               max(v) FILTER (i = step) OVER (PARTITION BY model, j) AS in_row
        FROM elimination WHERE step <= 17
    )
),
coefficients AS (SELECT model, i, v AS coefficient FROM elimination WHERE step = 18 AND j = 0),
predictions AS (
    SELECT design.*, intercept, train_rows, intercept + effect AS predicted,
           predicted - surge_multiplier AS miss
    FROM (
        SELECT model, row_index, sum(z * coefficient) AS effect
        FROM scaled JOIN coefficients USING (model, i) WHERE split <> 'train' GROUP BY model, row_index
    )
    JOIN design USING (model, row_index) JOIN intercepts USING (model)
    WHERE split <> 'train'
)
