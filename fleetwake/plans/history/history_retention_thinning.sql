-- uses: history
SELECT id, vehicle_id, route_id, event_time, latitude, longitude, speed
FROM history
QUALIFY (event_time < '2024-01-08') IS NOT TRUE
    OR row_number() OVER (
        PARTITION BY vehicle_id, time_bucket(INTERVAL 5 MINUTE, event_time)
        ORDER BY event_time DESC, id
    ) = 1
