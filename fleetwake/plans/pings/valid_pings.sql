-- uses: pings
SELECT seq, vid, rt, rtdir, des, event_time, latitude, longitude,
    weather_condition, temperature, wind_speed, produced_at
FROM pings
