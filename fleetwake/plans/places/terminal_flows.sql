-- uses: fixes
WITH calls AS (
    SELECT vehicle_id, event_time, min(zone_id) AS zone_id
    FROM fixes
    JOIN geofences ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
    WHERE zone_kind = 'terminal'
    GROUP BY ALL
), legs AS (
    SELECT vehicle_id, lag(zone_id) OVER track AS from_zone_id, zone_id AS to_zone_id,
        (epoch_us(event_time) - epoch_us(lag(event_time) OVER track)) / 1e6 AS travel_s
    FROM calls
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY event_time)
)
SELECT from_zone_id, to_zone_id, count(*) AS journeys, count(DISTINCT vehicle_id) AS vehicles,
    avg(travel_s) AS avg_travel_s, max(travel_s) AS max_travel_s
FROM legs
WHERE from_zone_id <> to_zone_id AND travel_s <= 7200
GROUP BY ALL
