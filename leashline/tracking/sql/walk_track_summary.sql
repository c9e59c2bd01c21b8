WITH pings AS (SELECT DISTINCT * FROM gps_traces),
legs AS (
    SELECT gps_id,
           2 * 6371 * asin(sqrt(
               sin(radians(lat - lag(lat) OVER track) / 2) ** 2
               + cos(radians(lat)) * cos(radians(lag(lat) OVER track))
                 * sin(radians(lng - lag(lng) OVER track) / 2) ** 2
           )) AS km,
           20 * epoch(recorded_at - lag(recorded_at) OVER track) / 3600 AS reach_km
    FROM pings
    WHERE lat IS NOT NULL AND lng IS NOT NULL
    WINDOW track AS (PARTITION BY booking_id ORDER BY recorded_at, gps_id)
)
SELECT booking_id, count(*) AS pings, count(legs.gps_id) AS fixes,
       min(recorded_at) AS started_at, max(recorded_at) AS ended_at, avg(speed_mph) AS avg_speed_mph,
       count(*) FILTER (km > reach_km) AS jump_legs, coalesce(sum(km) FILTER (km <= reach_km), 0) AS distance_km
FROM pings LEFT JOIN legs ON pings.gps_id = legs.gps_id
GROUP BY booking_id
