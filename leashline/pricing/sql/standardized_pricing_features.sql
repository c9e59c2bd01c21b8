{{holdout_fit}}
SELECT *
FROM (SELECT row_index, booking_id, design.split, 'z_' || feature AS heading, z FROM scaled JOIN design USING (row_index))
PIVOT (max(z) FOR heading IN (
    'z_hour_of_day', 'z_day_of_week', 'z_month', 'z_is_peak_hour', 'z_is_weekend', 'z_hour_sin', 'z_hour_cos',
    'z_dow_sin', 'z_dow_cos', 'z_month_sin', 'z_month_cos', 'z_zip_hour_demand', 'z_hist_avg_surge',
    'z_base_price', 'z_svc_overnight', 'z_svc_walk_30', 'z_svc_walk_60'
))
