-- uses: trips
WITH sorted AS (
    SELECT route_id, direction_id, coalesce(weather_condition, 'Unknown') AS weather_condition,
        count(*) AS trips,
        list_sort(list((epoch_us(end_time) - epoch_us(start_time)) / 1e6)) AS durations
    FROM trips
    WHERE fixes >= 5 AND route_id IS NOT NULL AND direction_id IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (durations), durations[(50 * trips + 99) // 100] AS median_s,
    durations[(95 * trips + 99) // 100] AS p95_s, (p95_s - median_s) / median_s AS buffer_index
FROM sorted
