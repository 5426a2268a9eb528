-- uses: fixes
WITH moments AS (
    SELECT DISTINCT vehicle_id,
        date_trunc('minute', event_time) + to_minutes(unnest(range(6))) AS as_of
    FROM fixes
)
SELECT as_of, route_id, count(*) AS live_vehicles, count(*) FILTER (is_delayed) AS downtown_vehicles
FROM moments
ASOF JOIN fixes ON moments.vehicle_id = fixes.vehicle_id AND as_of >= event_time
WHERE epoch_us(as_of) - epoch_us(event_time) < 300000000
GROUP BY ALL
