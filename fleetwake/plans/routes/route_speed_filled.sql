-- uses: history
WITH totals AS (
    SELECT route_id, time_bucket(INTERVAL 5 MINUTE, event_time) AS period,
        count(*) AS n, sum(speed) AS total
    FROM history
    WHERE speed IS NOT NULL AND event_time >= '2024-01-04' AND event_time < '2024-01-10 18:00:00'
    GROUP BY ALL
), grid AS (
    SELECT route_id,
        unnest(range(TIMESTAMP '2024-01-04', TIMESTAMP '2024-01-10 18:00:00', INTERVAL 5 MINUTE))
            AS "time"
    FROM (SELECT DISTINCT route_id FROM totals)
)
SELECT grid.route_id, "time", coalesce(n, 0) AS pings,
    last_value(total / n IGNORE NULLS) OVER series AS filled_speed,
    sum(total) OVER (series ROWS 11 PRECEDING) / sum(n) OVER (series ROWS 11 PRECEDING)
        AS hour_speed
FROM grid
LEFT JOIN totals ON grid.route_id IS NOT DISTINCT FROM totals.route_id AND "time" = period
WINDOW series AS (PARTITION BY grid.route_id ORDER BY "time")
