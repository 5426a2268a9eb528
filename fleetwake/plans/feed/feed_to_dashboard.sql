-- uses: ping_messages=published_topic, processed_history
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS "time", route_id, count(*) AS pings,
    avg(speed) AS avg_speed, count(*) FILTER (is_delayed) AS delayed_pings,
    min(temperature) AS min_temperature
FROM processed_history
GROUP BY ALL
