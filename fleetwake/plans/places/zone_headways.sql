-- uses: fix_steps
SELECT zone_id, id, vehicle_id, route_id, direction_id, event_time,
    (epoch_us(event_time) - epoch_us(lag(event_time) OVER (
        PARTITION BY zone_id, route_id, direction_id, event_time::DATE ORDER BY event_time, id
    ))) / 1e6 AS headway_s
FROM fix_steps
JOIN geofences ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
WHERE zone_kind = 'junction' AND route_id IS NOT NULL AND direction_id IS NOT NULL
    AND (step_s <= 600 AND prev_latitude BETWEEN lat_min AND lat_max
        AND prev_longitude BETWEEN lon_min AND lon_max) IS NOT TRUE
