-- uses: fix_steps
WITH numbered AS (
    SELECT *, sum(((step_s <= 300 AND step_m <= 20) IS NOT TRUE)::INT)
        OVER (PARTITION BY vehicle_id ORDER BY event_time) AS episode
    FROM fix_steps
)
SELECT vehicle_id, min(event_time) AS start_time, max(event_time) AS end_time, count(*) AS fixes,
    first(route_id ORDER BY event_time) AS route_id,
    first(latitude ORDER BY event_time) AS latitude,
    first(longitude ORDER BY event_time) AS longitude
FROM numbered
GROUP BY vehicle_id, episode
HAVING end_time >= start_time + INTERVAL 180 SECOND
