SELECT *, if(zip IS NULL, 1, count(*) OVER (PARTITION BY slot_date, hour_of_day, zip)) AS zip_hour_demand
FROM ({{completed_bookings}})
