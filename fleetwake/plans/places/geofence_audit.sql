-- uses: history
WITH visits AS (
    SELECT zone_id, count(*) AS pings, max(event_time) AS last_ping_at
    FROM history
    JOIN geofences ON latitude BETWEEN lat_min AND lat_max AND longitude BETWEEN lon_min AND lon_max
    GROUP BY zone_id
), zones AS (
    SELECT *,
        CASE WHEN lat_min <= lat_max AND lon_min <= lon_max
            THEN min(zone_id) OVER (PARTITION BY lat_min, lat_max, lon_min, lon_max) END AS original
    FROM geofences
)
SELECT zone_id, zone_kind,
    CASE
        WHEN original IS NULL THEN 'unusable'
        WHEN original <> zone_id THEN 'duplicate'
        WHEN visits.pings IS NULL THEN 'unvisited'
        ELSE 'ok'
    END AS finding,
    nullif(original, zone_id) AS same_as, coalesce(visits.pings, 0) AS pings, last_ping_at
FROM zones
LEFT JOIN visits USING (zone_id)
