-- uses: fixes
WITH positions AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS "time"
    FROM fixes
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, "time" ORDER BY event_time DESC) = 1
), centres AS (
    SELECT zone_id, (lat_min + lat_max) / 2 AS y, (lon_min + lon_max) / 2 AS x
    FROM geofences
    WHERE zone_kind = 'terminal' AND lat_min <= lat_max AND lon_min <= lon_max
), in_reach AS (
    SELECT *, sqrt(((latitude - y) * 111000) ** 2 + ((longitude - x) * 85000) ** 2) AS distance_m
    FROM positions
    JOIN centres ON latitude BETWEEN y - 0.01 AND y + 0.01
    WHERE distance_m <= 1000
)
SELECT zone_id, "time",
    row_number() OVER (PARTITION BY zone_id, "time" ORDER BY round(distance_m * 1000), id)::INT
        AS near_rank,
    vehicle_id, distance_m
FROM in_reach
QUALIFY near_rank <= 3
