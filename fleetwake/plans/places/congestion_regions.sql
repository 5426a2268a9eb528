-- uses: moving_rows
WITH RECURSIVE cells AS (
    SELECT date_trunc('hour', event_time) AS hour_start,
        floor(latitude * 500)::BIGINT AS cell_y, floor(longitude * 500)::BIGINT AS cell_x
    FROM moving_rows
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY ALL
    HAVING 2 * count(*) FILTER (speed < 10) > count(*)
), slow AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY hour_start, cell_y, cell_x) AS node FROM cells
), links AS MATERIALIZED (
    SELECT a.node AS source, b.node AS target
    FROM slow AS a JOIN slow AS b USING (hour_start)
    WHERE abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
    UNION ALL
    SELECT a.node, b.node
    FROM slow AS a JOIN slow AS b USING (cell_y, cell_x)
    WHERE abs(date_diff('hour', a.hour_start, b.hour_start)) = 1
), labels (node, region) USING KEY (node) AS (
    SELECT node, node FROM slow
    UNION ALL
    SELECT target, min(changed.region)
    FROM labels AS changed
    JOIN links ON source = changed.node
    JOIN recurring.labels AS known ON known.node = target AND changed.region < known.region
    GROUP BY target
)
SELECT cell.hour_start, cell.cell_y, cell.cell_x, head.hour_start AS region_start,
    head.cell_y AS region_y, head.cell_x AS region_x,
    count(*) OVER (PARTITION BY region) AS region_size
FROM labels
JOIN slow AS cell USING (node)
JOIN slow AS head ON head.node = region
