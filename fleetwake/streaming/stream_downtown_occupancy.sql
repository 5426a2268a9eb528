-- uses: pings
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(back) AS window_start,
    count(*) AS pings, count(DISTINCT vid) AS vehicles, count(DISTINCT rt) AS routes
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM pings WHERE high_delay_risk)
GROUP BY ALL
