-- The history rows that a relational table takes, with their time in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time)
FROM bus_history
WHERE (length(vehicle_id) > 50 OR length(route_id) > 50 OR length(direction_id) > 50
    OR length(weather_condition) > 100 OR NOT isfinite(latitude) OR NOT isfinite(longitude)
    OR NOT isfinite(speed) OR NOT isfinite(temperature)) IS NOT TRUE
