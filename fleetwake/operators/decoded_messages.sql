-- Every message with its fields as written, their typed values and its first fault.
-- uses: topic
WITH documents AS (
    SELECT *,
        CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{')
            THEN regexp_replace(
                msg_value, '("(?:vid|tmstmp|lat|lon|rt|rtdir|des|prdctdn)"\s*:\s*)(-?\d[\d.eE+-]*)',
                '\1"\2"', 'g')
        END AS doc
    FROM topic
), fields AS (
    SELECT *,
        doc ->> 'vid' AS vid, doc ->> 'tmstmp' AS tmstmp, doc ->> 'lat' AS lat,
        doc ->> 'lon' AS lon, doc ->> 'rt' AS rt, doc ->> 'rtdir' AS rtdir, doc ->> 'des' AS des,
        doc ->> 'timestamp_produced' AS timestamp_produced,
        CASE WHEN json_type(doc, '$.weather.condition') = 'VARCHAR'
            THEN doc ->> '$.weather.condition' END AS weather_condition,
        CASE WHEN json_type(doc, '$.weather.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.weather.temperature')::DOUBLE END AS temperature,
        CASE WHEN json_type(doc, '$.weather.wind_speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            THEN (doc ->> '$.weather.wind_speed')::DOUBLE END AS wind_speed
    FROM documents
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(tmstmp, '\d{8} ([01]?\d|2[0-3]):\d\d?') AND tmstmp >= '0001'
            THEN try_strptime(tmstmp, '%Y%m%d %H:%M') END AS event_time,
        CASE WHEN regexp_full_match(lat, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN try_cast(lat AS DOUBLE) END AS latitude,
        CASE WHEN regexp_full_match(lon, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
            THEN try_cast(lon AS DOUBLE) END AS longitude,
        CASE WHEN regexp_matches(timestamp_produced, '^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d')
            THEN try_cast(timestamp_produced AS TIMESTAMP) END AS produced_at
    FROM fields
)
SELECT *,
    CASE
        WHEN doc IS NULL THEN 'malformed_json'
        WHEN vid IS NULL THEN 'missing_vid'
        WHEN (isfinite(latitude) AND isfinite(longitude)) IS NOT TRUE THEN 'bad_coordinate'
        WHEN event_time IS NULL THEN 'bad_timestamp'
    END AS fault,
    (length(vid) > 50 OR length(rt) > 50 OR length(rtdir) > 50 OR length(weather_condition) > 100)
        IS TRUE AS too_long
FROM typed
