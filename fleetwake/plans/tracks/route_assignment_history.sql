-- uses: history
WITH reports AS (
    SELECT *
    FROM history
    WHERE event_time IS NOT NULL AND route_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY id) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY event_time)
        - row_number() OVER (PARTITION BY vehicle_id, route_id ORDER BY event_time) AS run
    FROM reports
)
SELECT vehicle_id, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY vehicle_id ORDER BY min(event_time)) AS valid_to,
    max(event_time) AS last_seen, route_id, count(*) AS reports
FROM numbered
GROUP BY vehicle_id, route_id, run
