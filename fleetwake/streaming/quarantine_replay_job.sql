-- uses: decoded_messages, processed_history
WITH reread AS (
    SELECT seq, vid, too_long, replace(lat, ',', '.') AS lat_text, replace(lon, ',', '.') AS lon_text,
        CASE WHEN regexp_full_match(tmstmp, '\d{8} ([01]?\d|2[0-3]):\d\d?:[0-5]\d')
            THEN try_strptime(tmstmp[:-4], '%Y%m%d %H:%M') ELSE event_time END AS event_time,
        CASE WHEN regexp_full_match(lat, '[+-]?\d+,\d+')
            THEN replace(lat, ',', '.')::DOUBLE ELSE latitude END AS latitude,
        CASE WHEN regexp_full_match(lon, '[+-]?\d+,\d+')
            THEN replace(lon, ',', '.')::DOUBLE ELSE longitude END AS longitude
    FROM decoded_messages
    WHERE vid IS NOT NULL
), measured AS (
    SELECT *,
        sqrt(((latitude - lag(latitude) OVER arrival) * 111000) ** 2
            + ((longitude - lag(longitude) OVER arrival) * 85000) ** 2) AS distance_m,
        date_diff('second', lag(event_time) OVER arrival, event_time) AS elapsed_s,
        CASE WHEN elapsed_s > 0 THEN round(distance_m / elapsed_s * 3.6, 2) ELSE 0 END AS speed,
        lead(seq) OVER arrival IS NULL AS in_status
    FROM reread
    WHERE event_time IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
    WINDOW arrival AS (PARTITION BY vid ORDER BY seq)
)
SELECT seq AS id, vid AS vehicle_id, event_time, latitude, longitude,
    'SRID=4326;POINT(' || lon_text || ' ' || lat_text || ')' AS geom, speed, in_status,
    CASE WHEN old_speed IS NULL THEN 'inserted' WHEN old_speed <> speed THEN 'corrected' ELSE 'kept'
    END AS replay_effect
FROM measured
LEFT JOIN (SELECT id AS seq, speed AS old_speed FROM processed_history) USING (seq)
WHERE NOT too_long
