-- uses: enriched_pings
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS "time", rt AS route_id, count(*) AS pings,
    avg(velocity_kmh) AS avg_speed
FROM enriched_pings
GROUP BY ALL
