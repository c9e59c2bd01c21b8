SELECT nullif(booking_id, '') AS booking_id, hour_of_day, day_of_week, month, is_peak_hour, is_weekend,
       nullif(zip, '') AS zip, nullif(service_type, '') AS service_type, surge_multiplier, final_price, base_price
FROM ({{completed_bookings}})
