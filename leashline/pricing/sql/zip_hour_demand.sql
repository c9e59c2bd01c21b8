SELECT booking_id, slot_date, hour_of_day, zip, zip_hour_demand FROM ({{bookings_with_local_demand}})
