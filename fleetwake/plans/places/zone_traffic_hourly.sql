-- uses: history
SELECT zone_id, date_trunc('hour', event_time) AS hour_start, zone_kind, count(*) AS pings,
    count(DISTINCT vehicle_id) AS vehicles,
    avg(speed) FILTER (speed BETWEEN 1 AND 100) AS avg_moving_speed
FROM history
JOIN geofences ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
WHERE event_time IS NOT NULL
GROUP BY ALL
