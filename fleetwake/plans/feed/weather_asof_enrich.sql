-- uses: feed_pings
SELECT poll_id, array_index, vid, fetch_id, weather_condition, temperature, wind_speed,
    (epoch_us(polled_at) - epoch_us(fetched_at)) // 1000000 AS weather_age_s
FROM feed_pings
