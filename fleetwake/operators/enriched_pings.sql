-- Each ping measured against the one that its vehicle sent before.
-- uses: pings
SELECT *,
    lag(seq) OVER arrival AS prev_seq,
    sqrt(((latitude - lag(latitude) OVER arrival) * 111000) ** 2
        + ((longitude - lag(longitude) OVER arrival) * 85000) ** 2) AS distance_m,
    date_diff('second', lag(event_time) OVER arrival, event_time) AS elapsed_s,
    CASE WHEN elapsed_s > 0 THEN round(distance_m / elapsed_s * 3.6, 2) ELSE 0 END AS velocity_kmh,
    lead(seq) OVER arrival IS NULL AS is_newest
FROM pings
WINDOW arrival AS (PARTITION BY vid ORDER BY seq)
