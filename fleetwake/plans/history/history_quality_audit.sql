-- uses: history
WITH checked AS (
    SELECT *, latitude IS NOT NULL AND longitude IS NOT NULL AS placed,
        regexp_extract(geom, '^SRID=4326;POINT\(([\d.eE+-]+) ([\d.eE+-]+)\)$', ['x', 'y']) AS point
    FROM history
)
SELECT event_time::DATE AS event_date, count(*) AS row_count,
    count(*) FILTER (NOT placed) AS no_position,
    count(*) FILTER (placed AND (abs(latitude) > 90 OR abs(longitude) > 180)) AS out_of_range,
    count(*) FILTER (latitude = 0 AND longitude = 0) AS zero_position,
    count(*) FILTER (placed AND (abs(try_cast(point.x AS DOUBLE) - longitude) <= 1e-7
        AND abs(try_cast(point.y AS DOUBLE) - latitude) <= 1e-7) IS NOT TRUE) AS geom_mismatch,
    count(*) FILTER ((speed BETWEEN 0 AND 100) IS NOT TRUE) AS bad_speed,
    count(*) FILTER (coalesce(route_id, '') = '') AS no_route,
    count(*) FILTER (coalesce(weather_condition, 'Unknown') = 'Unknown') AS no_weather
FROM checked
GROUP BY ALL
