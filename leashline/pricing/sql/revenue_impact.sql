{{holdout_fit}}
SELECT count(*) AS test_rows, sum(base_price) AS flat_revenue, sum(base_price * predicted) AS model_revenue,
       sum(base_price * surge_multiplier) AS actual_revenue,
       100 * (model_revenue - flat_revenue) / nullif(flat_revenue, 0) AS model_lift_pct
FROM predictions
