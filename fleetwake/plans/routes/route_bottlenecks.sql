-- uses: moving_rows
WITH cells AS (
    SELECT route_id, direction_id,
        floor(latitude * 500)::BIGINT AS cell_y, floor(longitude * 500)::BIGINT AS cell_x,
        count(*) AS pings, list(speed ORDER BY speed)[(count(*) + 1) // 2] AS median_speed
    FROM moving_rows
    WHERE route_id IS NOT NULL AND direction_id IS NOT NULL
        AND abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
    HAVING pings >= 5
)
SELECT route_id, direction_id,
    row_number() OVER (
        PARTITION BY route_id, direction_id ORDER BY median_speed, pings DESC, cell_y, cell_x
    )::INT AS slow_rank,
    cell_y, cell_x, pings, median_speed
FROM cells
QUALIFY slow_rank <= 5
