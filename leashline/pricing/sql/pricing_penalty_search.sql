WITH penalties AS (SELECT [0.1, 1, 10, 100, 1000, 10000] AS alphas)
SELECT alpha, avg(mae) AS cv_mae, stddev_pop(mae) AS cv_std, row_number() OVER (ORDER BY cv_mae, alpha) = 1 AS is_best
FROM ({{pricing_fold_errors}})
GROUP BY alpha
