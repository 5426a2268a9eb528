-- uses: fix_steps
SELECT id, vehicle_id, event_time, step_s AS elapsed_s,
    CASE WHEN step_s IS NOT NULL THEN 2 * 6371000 * asin(least(1, sqrt(
        sin(radians(latitude - prev_latitude) / 2) ** 2
        + cos(radians(latitude)) * cos(radians(prev_latitude))
            * sin(radians(longitude - prev_longitude) / 2) ** 2
    ))) END AS distance_m,
    distance_m / step_s * 3.6 AS speed_kmh
FROM fix_steps
