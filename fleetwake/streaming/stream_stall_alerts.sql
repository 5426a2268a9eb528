-- uses: pings
WITH RECURSIVE ordered AS MATERIALIZED (
    SELECT seq, vid, received_at, latitude, longitude,
        row_number() OVER (PARTITION BY vid ORDER BY seq) AS place,
        {'seq': seq, 'since': received_at, 'y': latitude, 'x': longitude} AS itself
    FROM pings
), walk AS (
    SELECT seq, vid, place, received_at, itself AS anchor FROM ordered WHERE place = 1
    UNION ALL
    SELECT ping.seq, ping.vid, ping.place, ping.received_at,
        CASE WHEN ping.received_at >= walk.received_at + INTERVAL 300 SECOND
            OR sqrt(((latitude - anchor.y) * 111000) ** 2
                + ((longitude - anchor.x) * 85000) ** 2) > 30
            THEN itself ELSE anchor END
    FROM walk
    JOIN ordered AS ping ON ping.vid = walk.vid AND ping.place = walk.place + 1
)
SELECT seq, vid, received_at AS alerted_at, anchor.seq AS anchor_seq,
    anchor.since AS stalled_since, anchor.y AS latitude, anchor.x AS longitude
FROM walk
WHERE received_at >= anchor.since + INTERVAL 600 SECOND
QUALIFY row_number() OVER (PARTITION BY anchor.seq ORDER BY seq) = 1
