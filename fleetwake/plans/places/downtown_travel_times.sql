-- uses: fix_steps
WITH RECURSIVE links AS MATERIALIZED (
    SELECT floor(prev_latitude * 500)::BIGINT AS from_y,
        floor(prev_longitude * 500)::BIGINT AS from_x,
        floor(latitude * 500)::BIGINT AS cell_y, floor(longitude * 500)::BIGINT AS cell_x,
        avg(step_s) AS mean_s
    FROM fix_steps
    WHERE step_s <= 300 AND step_kmh <= 100
    GROUP BY ALL
), best (cell_y, cell_x, travel_s) USING KEY (cell_y, cell_x) AS (
    SELECT DISTINCT floor(latitude * 500)::BIGINT, floor(longitude * 500)::BIGINT, 0::DOUBLE
    FROM fixes
    WHERE is_delayed
    UNION ALL
    SELECT from_y, from_x, min(changed.travel_s + mean_s)
    FROM best AS changed
    JOIN links USING (cell_y, cell_x)
    LEFT JOIN recurring.best AS known ON known.cell_y = from_y AND known.cell_x = from_x
    WHERE changed.travel_s + mean_s < coalesce(known.travel_s, 'infinity')
    GROUP BY from_y, from_x
)
SELECT *
FROM best
