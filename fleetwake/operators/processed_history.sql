-- The history rows that the messages become.
-- uses: enriched_pings
SELECT seq AS id, vid AS vehicle_id, rt AS route_id, rtdir AS direction_id, event_time,
    latitude, longitude, 'SRID=4326;POINT(' || lon || ' ' || lat || ')' AS geom,
    velocity_kmh AS speed, high_delay_risk AS is_delayed,
    coalesce(weather_condition, 'Unknown') AS weather_condition,
    coalesce(temperature, 0) AS temperature
FROM enriched_pings
WHERE NOT too_long
