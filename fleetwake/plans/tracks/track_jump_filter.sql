-- uses: fix_steps
WITH RECURSIVE walk AS (
    SELECT DISTINCT vehicle_id, 0::BIGINT AS place, NULL::BIGINT AS id,
        NULL::TIMESTAMP AS event_time, NULL::BIGINT AS anchor_id, false AS accepted,
        NULL::STRUCT(id BIGINT, micros BIGINT, y DOUBLE, x DOUBLE) AS anchor
    FROM fixes
    UNION ALL
    SELECT fix.vehicle_id, fix.place, fix.id, fix.event_time, anchor.id,
        NOT (latitude = 0 AND longitude = 0) AND (
            anchor IS NULL
            OR epoch_us(fix.event_time) - anchor.micros > 600000000
            OR sqrt(((latitude - anchor.y) * 111000) ** 2 + ((longitude - anchor.x) * 85000) ** 2)
                / ((epoch_us(fix.event_time) - anchor.micros) / 1e6) * 3.6 <= 100
        ) AS fits,
        CASE WHEN fits
            THEN {'id': fix.id, 'micros': epoch_us(fix.event_time), 'y': latitude, 'x': longitude}
            ELSE anchor END
    FROM walk
    JOIN fix_steps AS fix ON fix.vehicle_id = walk.vehicle_id AND fix.place = walk.place + 1
)
SELECT id, vehicle_id, event_time, anchor_id, accepted
FROM walk
WHERE place > 0
