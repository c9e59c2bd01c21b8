SELECT booking_id, hour_of_day, day_of_week, month, is_peak_hour, is_weekend,
       {{cyclic_columns}},
       zip_hour_demand, hist_avg_surge, base_price,
       (service_type = 'overnight')::INT AS svc_overnight,
       (service_type = 'walk_30')::INT AS svc_walk_30,
       (service_type = 'walk_60')::INT AS svc_walk_60,
       surge_multiplier
FROM ({{pricing_rows}})
