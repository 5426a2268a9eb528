-- Every vehicle object of every successful poll, with the weather then in force.
-- uses: polls, weather_observations
WITH elements AS (
    SELECT poll_id, polled_at, unnest(pings) AS ping, generate_subscripts(pings, 1) AS place
    FROM (SELECT *, json_extract(doc, '$."bustime-response".vehicle[*]') AS pings FROM polls)
    WHERE http_status = 200
)
SELECT poll_id, (place - 1)::INT AS array_index, polled_at,
    ping ->> 'vid' AS vid, ping ->> 'tmstmp' AS tmstmp, ping ->> 'lat' AS lat,
    ping ->> 'lon' AS lon, ping ->> 'rt' AS rt, ping ->> 'rtdir' AS rtdir, ping ->> 'des' AS des,
    rt IN ('3', '4', '9', '20', '66', '146', '147', '151') AS is_published,
    fetch_id, valid_from AS fetched_at,
    coalesce(weather_condition, 'Unknown') AS weather_condition,
    coalesce(temperature, 0) AS temperature, wind_speed
FROM elements
ASOF LEFT JOIN weather_observations ON polled_at >= valid_from
WHERE json_type(ping) = 'OBJECT'
