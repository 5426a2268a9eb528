-- uses: fix_steps
WITH RECURSIVE tracked AS MATERIALIZED (
    SELECT *,
        max(CASE WHEN (step_s <= 600 AND prev_time::DATE = event_time::DATE) IS NOT TRUE
            THEN event_time END) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS track_start
    FROM fix_steps
), segments AS (
    SELECT vehicle_id, min(place) AS low, max(place) AS high
    FROM tracked
    GROUP BY vehicle_id, track_start
    UNION ALL
    SELECT vehicle_id, unnest([low, middle]), unnest([middle, high])
    FROM (
        SELECT s.vehicle_id, low, high, p.place AS middle,
            (b.latitude - a.latitude) * 111000 AS north,
            (b.longitude - a.longitude) * 85000 AS east,
            (p.latitude - a.latitude) * 111000 AS up,
            (p.longitude - a.longitude) * 85000 AS across,
            CASE WHEN north = 0 AND east = 0 THEN 0
                ELSE least(greatest((up * north + across * east) / (north ** 2 + east ** 2), 0), 1)
            END AS part,
            round(1000 * sqrt((up - part * north) ** 2 + (across - part * east) ** 2)) AS offset_mm
        FROM segments AS s
        JOIN tracked AS a ON a.vehicle_id = s.vehicle_id AND a.place = low
        JOIN tracked AS b ON b.vehicle_id = s.vehicle_id AND b.place = high
        JOIN tracked AS p ON p.vehicle_id = s.vehicle_id AND p.track_start = a.track_start
            AND p.place > low AND p.place < high
        QUALIFY row_number() OVER (PARTITION BY s.vehicle_id, low ORDER BY -offset_mm, middle) = 1
    )
    WHERE offset_mm > 25000
)
SELECT id, vehicle_id, track_start, event_time, latitude, longitude
FROM tracked
SEMI JOIN (SELECT vehicle_id, unnest([low, high]) AS place FROM segments) USING (vehicle_id, place)
