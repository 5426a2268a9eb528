-- uses: moving_rows
WITH conditions AS (
    SELECT coalesce(weather_condition, 'Unknown') AS weather_condition,
        is_delayed IS TRUE AS is_delayed, count(*) AS pings, avg(speed) AS avg_speed,
        count(*) FILTER (speed < 10) / count(*) AS slow_share
    FROM moving_rows
    GROUP BY ALL
)
SELECT *,
    avg_speed / max(avg_speed) FILTER (weather_condition = 'Clear') OVER (PARTITION BY is_delayed)
        AS ratio_to_clear
FROM conditions
