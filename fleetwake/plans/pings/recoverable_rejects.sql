-- uses: decoded_messages
WITH reread AS (
    SELECT seq, fault, vid,
        CASE WHEN regexp_full_match(tmstmp, '\d{8} ([01]?\d|2[0-3]):\d\d?:[0-5]\d')
            THEN try_strptime(tmstmp[:-4], '%Y%m%d %H:%M') ELSE event_time END AS event_time,
        CASE WHEN regexp_full_match(lat, '[+-]?\d+,\d+')
            THEN replace(lat, ',', '.')::DOUBLE ELSE latitude END AS latitude,
        CASE WHEN regexp_full_match(lon, '[+-]?\d+,\d+')
            THEN replace(lon, ',', '.')::DOUBLE ELSE longitude END AS longitude
    FROM decoded_messages
    WHERE fault IN ('bad_coordinate', 'bad_timestamp') AND NOT too_long
)
SELECT seq, fault AS reason, vid, event_time, latitude, longitude
FROM reread
WHERE event_time IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
