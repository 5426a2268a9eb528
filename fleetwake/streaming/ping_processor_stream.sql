-- uses: processed_history, latest_vehicle_status
SELECT *, id IN (SELECT seq FROM latest_vehicle_status) AS in_status
FROM processed_history
