-- uses: history
SELECT event_time::DATE AS event_date, count(*) AS row_count,
    count(DISTINCT vehicle_id) AS vehicles, min(id) AS min_id, max(id) AS max_id
FROM history
WHERE (length(vehicle_id) > 50 OR length(route_id) > 50 OR length(direction_id) > 50
    OR length(weather_condition) > 100) IS NOT TRUE
GROUP BY ALL
