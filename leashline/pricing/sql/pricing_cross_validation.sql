WITH penalties AS (SELECT [1.0] AS alphas)
SELECT fold, train_rows, test_rows, mae, avg(mae) OVER () AS cv_mae, stddev_pop(mae) OVER () AS cv_std
FROM ({{pricing_fold_errors}})
