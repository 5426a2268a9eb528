-- uses: moving_rows
WITH periods AS (
    SELECT route_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS "time",
        count(*) AS pings, avg(speed) AS avg_speed
    FROM moving_rows
    GROUP BY ALL
)
SELECT route_id, "time", pings, avg_speed, count(*) AS baseline_pings, avg(speed) AS baseline_speed
FROM periods
JOIN moving_rows USING (route_id)
WHERE event_time >= "time" - INTERVAL 1 HOUR AND event_time < "time"
GROUP BY route_id, "time", pings, avg_speed
HAVING pings >= 3 AND baseline_pings >= 10 AND avg_speed < 0.6 * baseline_speed
