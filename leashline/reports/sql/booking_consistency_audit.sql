WITH checked AS (
    SELECT booking_id,
           count(*) OVER (PARTITION BY booking_id) > 1 AS repeated,
           b.status IS NULL OR b.status NOT IN ('completed', 'cancelled', 'no_show') AS status,
           c.service_type IS NULL OR b.base_price <> c.base_price OR b.duration_min <> c.duration_min AS service,
           surge_multiplier IS NULL OR surge_multiplier < 0.85 OR surge_multiplier > 1.35 AS surge,
           final_price IS NULL OR abs(final_price - b.base_price * surge_multiplier) > 0.00501 AS price,
           hour(scheduled_at) NOT BETWEEN 6 AND 20 AS hours,
           hour_of_day <> hour(scheduled_at) OR day_of_week <> isodow(scheduled_at) - 1
               OR b.month <> month(scheduled_at)
               OR is_peak_hour <> (hour(scheduled_at) IN (7, 8, 9, 17, 18, 19))::INT
               OR is_weekend <> (isodow(scheduled_at) >= 6)::INT AS calendar,
           b.zip IS NULL OR NOT regexp_full_match(b.zip, '[0-9]{5}') AS zip
    FROM bookings b LEFT JOIN service_catalog c ON b.service_type = c.service_type
)
SELECT DISTINCT booking_id, rule
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (booking_id)) INTO NAME rule VALUE broken)
WHERE broken
