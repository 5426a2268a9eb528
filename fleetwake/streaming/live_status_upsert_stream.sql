-- uses: latest_vehicle_status
SELECT * EXCLUDE (origin),
    written_at + INTERVAL 300 SECOND > (SELECT max(received_at) FROM topic) AS is_live
FROM (
    SELECT * REPLACE (make_timestamp(epoch_us(written_at)) AS written_at), 0 AS origin
    FROM vehicle_status
    UNION ALL
    SELECT *, 1 FROM latest_vehicle_status
)
QUALIFY row_number() OVER (PARTITION BY status_key ORDER BY seq DESC, origin) = 1
