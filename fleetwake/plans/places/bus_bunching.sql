-- uses: fixes
SELECT bus.id, bus.vehicle_id, route_id, event_time, other.vehicle_id AS nearest_vehicle_id,
    sqrt(((other.latitude - bus.latitude) * 111000) ** 2
        + ((other.longitude - bus.longitude) * 85000) ** 2) AS gap_m
FROM fixes AS bus
JOIN fixes AS other USING (event_time, route_id, direction_id)
WHERE other.vehicle_id <> bus.vehicle_id AND gap_m <= 200
QUALIFY row_number() OVER (PARTITION BY bus.id ORDER BY round(gap_m * 1000), other.id) = 1
