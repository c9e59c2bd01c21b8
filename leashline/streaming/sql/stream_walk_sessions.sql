WITH gaps AS (
    SELECT *, recorded_at - lag(recorded_at) OVER (PARTITION BY booking_id ORDER BY recorded_at) AS gap
    FROM (SELECT DISTINCT * FROM gps_traces)
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 300 SECONDS) OVER (PARTITION BY booking_id ORDER BY recorded_at)
              AS session_no
    FROM gaps
)
SELECT booking_id, min(recorded_at) AS session_start, max(recorded_at) AS session_end, count(*) AS pings,
       max(speed_mph) AS max_speed_mph
FROM numbered
GROUP BY booking_id, session_no
