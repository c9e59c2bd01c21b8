WITH slots AS (
    SELECT b.zip, year_month, date_trunc('hour', scheduled_at) AS slot, count(*) AS load,
           count(*) FILTER (w.zip <> b.zip) AS from_outside,
           (SELECT count(*) FROM walkers resident WHERE resident.zip = b.zip) AS residents
    FROM (SELECT DISTINCT * FROM ({{completed_bookings}})) b
    LEFT JOIN walkers w ON walker_id = w.user_id
    WHERE b.zip IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT zip, year_month, sum(load)::BIGINT AS bookings, residents AS resident_walkers,
       first(slot ORDER BY load DESC, slot) AS busiest_slot, max(load) AS busiest_slot_bookings,
       count(*) FILTER (load > residents) AS overloaded_slots, sum(from_outside)::BIGINT AS served_from_outside
FROM slots
GROUP BY zip, year_month, residents
