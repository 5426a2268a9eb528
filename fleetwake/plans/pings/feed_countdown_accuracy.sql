-- uses: pings
WITH fixes AS (
    SELECT vid, rt, rtdir, event_time, doc ->> 'prdctdn' AS promise
    FROM pings
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY vid, event_time ORDER BY seq) = 1
), marked AS (
    SELECT *,
        (date_diff('second', lag(event_time) OVER track, event_time) <= 600
            AND rt IS NOT DISTINCT FROM lag(rt) OVER track
            AND rtdir IS NOT DISTINCT FROM lag(rtdir) OVER track) IS NOT TRUE AS opens,
        date_diff('second', event_time, lead(event_time) OVER track) <= 600
            AND rt = lead(rt) OVER track AND rtdir <> lead(rtdir) OVER track AS turns
    FROM fixes
    WINDOW track AS (PARTITION BY vid ORDER BY event_time)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY vid ORDER BY event_time) AS trip,
        CASE WHEN promise = 'DUE' THEN 0
            WHEN regexp_full_match(promise, '[0-9]{1,3}') THEN try_cast(promise AS INT)
        END AS countdown_min
    FROM marked
), errors AS (
    SELECT rt, countdown_min,
        date_diff('second', event_time, max(event_time) OVER ride) - 60 * countdown_min AS error_s
    FROM numbered
    WINDOW ride AS (PARTITION BY vid, trip)
    QUALIFY countdown_min IS NOT NULL AND count(*) OVER ride >= 5 AND bool_or(turns) OVER ride
)
SELECT rt, countdown_min, count(*) AS predictions, avg(error_s) AS mean_error_s,
    avg(abs(error_s)) AS mean_abs_error_s,
    list_sort(list(abs(error_s)))[(9 * count(*) + 9) // 10] AS p90_abs_error_s
FROM errors
GROUP BY rt, countdown_min
