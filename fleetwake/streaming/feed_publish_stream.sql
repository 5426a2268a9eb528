-- uses: feed_pings
SELECT poll_id, array_index, coalesce(vid, floor(epoch(polled_at))::BIGINT::VARCHAR) AS msg_key,
    vid, rt, tmstmp, lat, lon, weather_condition, temperature, wind_speed,
    strftime(polled_at, '%Y-%m-%dT%H:%M:%S.%f') AS timestamp_produced
FROM feed_pings
WHERE is_published
