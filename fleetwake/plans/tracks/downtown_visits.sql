-- uses: fix_steps
WITH numbered AS (
    SELECT *, sum(((is_delayed AND step_s <= 600) IS NOT TRUE)::INT) OVER track AS visit,
        CASE WHEN lead(step_s) OVER track <= 600 THEN lead(event_time) OVER track END AS next_at
    FROM fix_steps
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY event_time)
)
SELECT vehicle_id, min(event_time) AS entered_at, max(event_time) AS last_inside_at,
    last(next_at ORDER BY event_time) AS exited_at,
    first(route_id ORDER BY event_time) AS route_id, count(*) AS fixes
FROM numbered
WHERE is_delayed
GROUP BY vehicle_id, visit
