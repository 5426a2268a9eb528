-- uses: history
SELECT id, vehicle_id, route_id, event_time,
    sqrt(((latitude - 41.8781) * 111000) ** 2 + ((longitude + 87.6298) * 85000) ** 2) AS distance_m
FROM history
WHERE distance_m <= 500
