-- uses: pings
SELECT seq, vid, rt, event_time, latitude, longitude
FROM pings
QUALIFY row_number() OVER (PARTITION BY vid, event_time, latitude, longitude ORDER BY seq) = 1
