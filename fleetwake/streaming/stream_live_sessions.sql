-- uses: pings
WITH marked AS (
    SELECT vid, received_at,
        (received_at < lag(received_at) OVER (PARTITION BY vid ORDER BY received_at)
            + INTERVAL 300 SECOND) IS NOT TRUE AS opens
    FROM pings
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY vid ORDER BY received_at) AS spell FROM marked
)
SELECT vid, min(received_at) AS started_at, max(received_at) + INTERVAL 300 SECOND AS expires_at,
    count(*) AS pings, expires_at <= (SELECT max(received_at) FROM topic) AS expired
FROM numbered
GROUP BY vid, spell
