WITH documents AS (
    SELECT fetch_id, make_timestamp(epoch_us(fetched_at)) AS valid_from,
        CASE WHEN json_valid(body) THEN body END AS doc
    FROM weather_responses
    WHERE http_status = 200
), good AS (
    SELECT *
    FROM documents
    WHERE json_type(doc, '$.weather[0].main') = 'VARCHAR'
        AND json_type(doc, '$.main.temp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        AND json_type(doc, '$.wind.speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    QUALIFY row_number() OVER (PARTITION BY valid_from ORDER BY fetch_id DESC) = 1
)
SELECT fetch_id, valid_from, lead(valid_from) OVER (ORDER BY valid_from) AS valid_to,
    doc ->> '$.weather[0].main' AS weather_condition,
    (doc ->> '$.main.temp')::DOUBLE AS temperature,
    (doc ->> '$.wind.speed')::DOUBLE AS wind_speed
FROM good
