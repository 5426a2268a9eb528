-- uses: polls, feed_pings
SELECT poll_id, poller_id, polled_at,
    CASE
        WHEN http_status IS NULL THEN 'no_response'
        WHEN http_status <> 200 THEN 'http_error'
        WHEN doc IS NULL THEN 'malformed'
        WHEN published IS NULL THEN 'no_vehicles'
        ELSE 'ok'
    END AS outcome,
    coalesce(published, 0) AS records
FROM polls
LEFT JOIN (
    SELECT poll_id, count(*) FILTER (is_published) AS published FROM feed_pings GROUP BY poll_id
) USING (poll_id)
