WITH holdout AS (
    {{holdout_fit}}
    SELECT train_rows, count(*) AS test_rows, 17 AS n_features,
           avg(abs(surge_multiplier - intercept)) AS baseline_mae,
           sqrt(avg((surge_multiplier - intercept) ** 2)) AS baseline_rmse,
           avg(abs(miss)) AS mae,
           sqrt(avg(miss ** 2)) AS rmse,
           1 - avg(miss ** 2) / nullif(var_pop(surge_multiplier), 0) AS r2,
           100 * (baseline_mae - mae) / nullif(baseline_mae, 0) AS mae_improvement_pct,
           100 * (baseline_rmse - rmse) / nullif(baseline_rmse, 0) AS rmse_improvement_pct
    FROM predictions
    GROUP BY train_rows
)
SELECT *
FROM holdout
POSITIONAL JOIN (SELECT max(cv_mae) AS cv_mae, max(cv_std) AS cv_std FROM ({{pricing_cross_validation}}))
POSITIONAL JOIN (SELECT model_lift_pct AS revenue_lift_pct FROM ({{revenue_impact}}))
