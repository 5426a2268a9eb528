-- uses: history
SELECT bit_count(grouping(event_date, route_id, direction_id))::INT AS rollup_level,
    event_date, route_id, direction_id, count(*) AS pings, count(DISTINCT vehicle_id) AS vehicles,
    avg(speed) FILTER (speed BETWEEN 1 AND 100) AS avg_moving_speed,
    count(*) FILTER (is_delayed) / count(*) AS delayed_share
FROM (SELECT *, event_time::DATE AS event_date FROM history)
GROUP BY ROLLUP (event_date, route_id, direction_id)
HAVING pings > 0
