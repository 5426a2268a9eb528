-- uses: moving_rows
SELECT route_id, isodow(event_time) >= 6 AS is_weekend, hour(event_time)::INT AS hour_of_day,
    count(*) AS pings, quantile_cont(speed, 0.15) AS p15_speed,
    quantile_cont(speed, 0.5) AS p50_speed, quantile_cont(speed, 0.85) AS p85_speed
FROM moving_rows
GROUP BY ALL
