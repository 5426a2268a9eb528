-- uses: fixes
WITH marked AS (
    SELECT *, coalesce(
        event_time - lag(event_time) OVER track <= INTERVAL 600 SECOND
        AND route_id = lag(route_id) OVER track AND direction_id = lag(direction_id) OVER track,
        false
    ) AS continues
    FROM fixes
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY event_time)
), on_trips AS (
    SELECT *, count_if(NOT continues) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS trip
    FROM marked
), calls AS (
    SELECT vehicle_id, trip, event_time, route_id, direction_id, min(zone_id) AS zone_id
    FROM on_trips
    JOIN geofences ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
    WHERE zone_kind = 'junction'
    GROUP BY ALL
), moves AS (
    SELECT route_id, direction_id, lag(zone_id) OVER ride AS from_zone_id, zone_id AS to_zone_id,
        (epoch_us(event_time) - epoch_us(lag(event_time) OVER ride)) / 1e6 AS travel_s
    FROM calls
    WINDOW ride AS (PARTITION BY vehicle_id, trip ORDER BY event_time)
), sorted AS (
    SELECT route_id, direction_id, from_zone_id, to_zone_id, count(*) AS legs,
        list_sort(list(travel_s)) AS times
    FROM moves
    WHERE from_zone_id <> to_zone_id
    GROUP BY ALL
)
SELECT * EXCLUDE (times), times[(50 * legs + 99) // 100] AS median_s,
    times[(85 * legs + 99) // 100] AS p85_s
FROM sorted
