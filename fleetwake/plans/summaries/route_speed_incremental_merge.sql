-- uses: history
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS "time", route_id, count(*) AS pings,
    avg(speed) AS avg_speed, max(id) AS last_id
FROM history
WHERE event_time IS NOT NULL
GROUP BY ALL
