-- uses: zone_headways
SELECT zone_id, route_id, direction_id, event_time::DATE AS event_date, count(*) AS headways,
    avg(headway_s) AS mean_headway_s,
    sum(headway_s ** 2) / nullif(2 * sum(headway_s), 0) AS mean_wait_s,
    mean_wait_s - mean_headway_s / 2 AS excess_wait_s,
    count(*) FILTER (headway_s > 3600) AS service_breaks, max(headway_s) AS longest_headway_s
FROM zone_headways
WHERE headway_s IS NOT NULL
GROUP BY zone_id, route_id, direction_id, event_date
