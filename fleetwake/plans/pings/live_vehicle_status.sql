-- uses: latest_vehicle_status
SELECT *
FROM latest_vehicle_status
WHERE written_at > (SELECT max(received_at) FROM topic) - INTERVAL 300 SECOND
