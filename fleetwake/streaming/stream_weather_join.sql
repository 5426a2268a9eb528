-- uses: feed_pings
SELECT fetch_id, rt, weather_condition, count(*) AS pings, max(polled_at) AS last_polled_at
FROM feed_pings
WHERE is_published
GROUP BY ALL
