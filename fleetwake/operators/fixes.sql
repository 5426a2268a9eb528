-- The first located row of each vehicle and instant.
-- uses: history
SELECT *
FROM history
WHERE event_time IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
QUALIFY row_number() OVER (PARTITION BY vehicle_id, event_time ORDER BY id) = 1
