-- uses: ping_messages=published_topic, ping_processor_stream
SELECT vehicle_id, row_number() OVER (PARTITION BY vehicle_id ORDER BY id) AS ping_no,
    * EXCLUDE (id, vehicle_id, geom)
FROM ping_processor_stream
