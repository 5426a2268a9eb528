SELECT zoom,
    floor((longitude + 180) / 360 * 2 ** zoom)::BIGINT AS tile_x,
    floor((1 - ln(tan(radians(latitude)) + 1 / cos(radians(latitude))) / pi()) / 2 * 2 ** zoom)
        ::BIGINT AS tile_y,
    count(*) AS pings, count(DISTINCT vehicle_id) AS vehicles,
    avg(speed) FILTER (speed BETWEEN 1 AND 100) AS avg_moving_speed
FROM (SELECT *, unnest([12, 14, 16]) AS zoom FROM bus_history)
WHERE latitude BETWEEN -85 AND 85 AND longitude >= -180 AND longitude < 180
GROUP BY ALL
