-- uses: history, topic=unstored_messages, processed_history
WITH last_stored AS (
    SELECT *
    FROM history
    WHERE event_time IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
    QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY id DESC) = 1
), continued AS (
    SELECT ping.seq AS id,
        round(sqrt(((ping.latitude - earlier.latitude) * 111000) ** 2
            + ((ping.longitude - earlier.longitude) * 85000) ** 2)
            / ((epoch_us(ping.event_time) - epoch_us(earlier.event_time)) / 1e6) * 3.6, 2) AS kmh
    FROM enriched_pings AS ping
    JOIN last_stored AS earlier ON ping.vid = earlier.vehicle_id
    WHERE ping.prev_seq IS NULL AND ping.event_time > earlier.event_time
)
SELECT * FROM history
UNION ALL
SELECT * EXCLUDE (kmh) REPLACE (coalesce(kmh, speed) AS speed)
FROM processed_history
LEFT JOIN continued USING (id)
