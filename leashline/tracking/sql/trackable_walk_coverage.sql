WITH walks AS (
    SELECT DISTINCT booking_id, walker_id, service_type, floor(duration_min / 2)::INT AS expected_pings
    FROM ({{completed_bookings}})
    WHERE service_type IN ('walk_30', 'walk_60')
)
SELECT walks.*, count(DISTINCT gps_id) AS received_pings,
       greatest(expected_pings, 0)
           - count(DISTINCT ping_index) FILTER (ping_index BETWEEN 0 AND expected_pings - 1) AS missing_pings,
       CASE WHEN received_pings = 0 THEN 'none' WHEN missing_pings = 0 THEN 'full' ELSE 'partial' END AS coverage
FROM walks LEFT JOIN gps_traces ON walks.booking_id = gps_traces.booking_id
GROUP BY walks.booking_id, walks.walker_id, service_type, expected_pings
