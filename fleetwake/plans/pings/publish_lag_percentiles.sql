-- uses: pings
WITH lags AS (
    SELECT date_trunc('hour', received_at) AS hour_start, rt,
        floor((epoch_us(received_at) - epoch_us(event_time)) / 1e6)::BIGINT AS lag_s
    FROM pings
), sorted AS (
    SELECT hour_start, rt, count(*) AS pings, list(lag_s ORDER BY lag_s) AS lags,
        count(*) FILTER (lag_s >= 300) AS stale_pings
    FROM lags
    GROUP BY ALL
)
SELECT hour_start, rt, pings, lags[(50 * pings + 99) // 100] AS p50_lag_s,
    lags[(95 * pings + 99) // 100] AS p95_lag_s, lags[pings] AS max_lag_s, stale_pings
FROM sorted
