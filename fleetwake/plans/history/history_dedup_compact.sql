-- uses: history
SELECT *, count(*) OVER report AS copies
FROM history
WINDOW report AS (PARTITION BY vehicle_id, event_time, latitude, longitude)
QUALIFY id = min(id) OVER report
