-- uses: fixes
SELECT vehicle_id, event_time::DATE AS event_date, count(*) AS points,
    'SRID=4326;LINESTRING(' || string_agg(
        longitude::DECIMAL(9, 6) || ' ' || latitude::DECIMAL(9, 6), ',' ORDER BY event_time
    ) || ')' AS track
FROM fixes
WHERE NOT (latitude = 0 AND longitude = 0)
GROUP BY ALL
HAVING points >= 2
