-- uses: fix_steps
SELECT vehicle_id, event_time AS minute_time, latitude, longitude, false AS interpolated
FROM fixes
WHERE event_time = date_trunc('minute', event_time)
UNION ALL
SELECT vehicle_id, minute_time, prev_latitude + (latitude - prev_latitude) * part,
    prev_longitude + (longitude - prev_longitude) * part, true
FROM (
    SELECT *, (epoch_us(minute_time) - epoch_us(prev_time)) / 1e6 / step_s AS part
    FROM (
        SELECT *,
            unnest(range(date_trunc('minute', prev_time), event_time, INTERVAL 1 MINUTE))
                AS minute_time
        FROM fix_steps
        WHERE step_s <= 600
    )
    WHERE minute_time > prev_time
)
