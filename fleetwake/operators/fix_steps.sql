-- Each fix with the step from the vehicle's fix before it.
-- uses: fixes
SELECT *,
    row_number() OVER track AS place,
    lag(event_time) OVER track AS prev_time,
    lag(latitude) OVER track AS prev_latitude,
    lag(longitude) OVER track AS prev_longitude,
    (epoch_us(event_time) - epoch_us(prev_time)) / 1e6 AS step_s,
    sqrt(((latitude - prev_latitude) * 111000) ** 2 + ((longitude - prev_longitude) * 85000) ** 2)
        AS step_m,
    step_m / step_s * 3.6 AS step_kmh
FROM fixes
WINDOW track AS (PARTITION BY vehicle_id ORDER BY event_time)
