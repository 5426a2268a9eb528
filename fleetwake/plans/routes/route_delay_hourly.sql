-- uses: moving_rows
WITH hours AS (
    SELECT route_id, date_trunc('hour', event_time) AS hour_start,
        count(*) AS pings, avg(speed) AS avg_speed
    FROM moving_rows
    GROUP BY ALL
), free_flow AS (
    SELECT route_id, quantile_cont(speed, 0.85) AS free_flow_speed
    FROM moving_rows
    GROUP BY ALL
)
SELECT *,
    CASE WHEN 3600 / avg_speed - 3600 / free_flow_speed < 0.001 THEN 0
        ELSE 3600 / avg_speed - 3600 / free_flow_speed END AS delay_s_per_km
FROM hours
JOIN free_flow USING (route_id)
