-- One row per one-way trip.
-- uses: fix_steps
WITH marked AS (
    SELECT *,
        (step_s <= 600
            AND route_id IS NOT DISTINCT FROM lag(route_id) OVER track
            AND direction_id IS NOT DISTINCT FROM lag(direction_id) OVER track) IS NOT TRUE AS opens
    FROM fix_steps
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY event_time)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS trip
    FROM marked
)
SELECT vehicle_id, min(event_time) AS start_time, max(event_time) AS end_time,
    route_id, direction_id, count(*) AS fixes,
    coalesce(sum(step_m) FILTER (NOT opens AND step_kmh <= 100), 0) AS distance_m,
    first(weather_condition ORDER BY event_time) AS weather_condition
FROM numbered
GROUP BY vehicle_id, trip, route_id, direction_id
