-- uses: fixes
WITH followed AS (
    SELECT vehicle_id, latitude, longitude,
        (epoch_us(lead(event_time) OVER track) - epoch_us(event_time)) / 1e6 AS silence_s
    FROM fixes
    WHERE latitude <> 0 OR longitude <> 0
    WINDOW track AS (PARTITION BY vehicle_id ORDER BY event_time)
    QUALIFY route_id = lead(route_id) OVER track AND direction_id = lead(direction_id) OVER track
), rated AS (
    SELECT *, silence_s >= 180 AS is_dropout,
        avg((silence_s >= 180)::INT) OVER () AS fleet_rate,
        avg((silence_s >= 180)::INT) OVER (PARTITION BY vehicle_id) AS own_rate
    FROM followed
    WHERE silence_s <= 1800
), cells AS (
    SELECT floor(latitude * 500)::BIGINT AS cell_y, floor(longitude * 500)::BIGINT AS cell_x,
        count(*) AS fixes, count(*) FILTER (is_dropout) AS dropouts,
        count(DISTINCT vehicle_id) FILTER (is_dropout) AS vehicles,
        avg(silence_s) FILTER (is_dropout) AS avg_silence_s,
        dropouts / count(*) AS dropout_share,
        greatest(sum(fleet_rate), sum(own_rate)) AS expected_dropouts
    FROM rated
    GROUP BY cell_y, cell_x
)
SELECT * FROM cells
WHERE vehicles >= 2 AND CASE WHEN dropouts > expected_dropouts
    THEN dropouts * ln(dropouts / expected_dropouts) - (dropouts - expected_dropouts)
END >= ln((SELECT greatest(count(*), 1) FROM cells) / 0.01)
