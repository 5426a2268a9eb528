-- The messages that the landed responses become.
-- uses: feed_pings
SELECT row_number() OVER (ORDER BY poll_id, array_index) AS seq, vid AS msg_key,
    json_object(
        'vid', vid, 'tmstmp', tmstmp, 'lat', lat, 'lon', lon, 'rt', rt, 'rtdir', rtdir,
        'weather', json_object('condition', weather_condition, 'temperature', temperature)
    )::VARCHAR AS msg_value,
    polled_at AS received_at
FROM feed_pings
WHERE is_published
