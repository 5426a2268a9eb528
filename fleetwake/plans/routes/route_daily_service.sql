-- uses: trips
WITH service AS (
    SELECT *, start_time::DATE AS event_date
    FROM trips
    WHERE fixes >= 5 AND route_id IS NOT NULL AND direction_id IS NOT NULL
), totals AS (
    SELECT route_id, event_date, count(*) AS trips, count(DISTINCT vehicle_id) AS vehicles,
        min(start_time) AS first_departure, max(end_time) AS last_arrival,
        sum(epoch_us(end_time) - epoch_us(start_time)) / 3600e6 AS service_hours,
        sum(distance_m) / 1000 AS distance_km
    FROM service
    GROUP BY ALL
), trip_minutes AS (
    SELECT route_id, start_time,
        unnest(generate_series(date_trunc('minute', start_time), end_time, INTERVAL 1 MINUTE))
            AS minute_time
    FROM service
), peaks AS (
    SELECT route_id, minute_time::DATE AS event_date, minute_time, count(*) AS under_way
    FROM trip_minutes
    WHERE minute_time >= start_time
    GROUP BY route_id, event_date, minute_time
    QUALIFY row_number() OVER (
        PARTITION BY route_id, event_date ORDER BY under_way DESC, minute_time
    ) = 1
)
SELECT totals.*, coalesce(under_way, 0) AS peak_vehicles, minute_time AS peak_at
FROM totals
LEFT JOIN peaks USING (route_id, event_date)
