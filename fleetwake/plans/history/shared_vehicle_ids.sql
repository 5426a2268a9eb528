-- uses: history
WITH spreads AS (
    SELECT vehicle_id, event_time,
        sqrt(((max(latitude) - min(latitude)) * 111000) ** 2
            + ((max(longitude) - min(longitude)) * 85000) ** 2) AS spread_m
    FROM history
    WHERE event_time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
        AND NOT (latitude = 0 AND longitude = 0)
    GROUP BY ALL
)
SELECT vehicle_id, count(*) AS report_times, count(*) FILTER (spread_m > 2000) AS conflicts,
    max(spread_m) AS max_spread_m,
    min(event_time) FILTER (spread_m > 2000) AS first_conflict,
    max(event_time) FILTER (spread_m > 2000) AS last_conflict
FROM spreads
GROUP BY vehicle_id
HAVING conflicts > 0
