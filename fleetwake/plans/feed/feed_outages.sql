-- uses: poll_record_counts
WITH numbered AS (
    SELECT *, sum((outcome = 'ok')::INT) OVER turn AS spell, lead(polled_at) OVER turn AS next_at
    FROM poll_record_counts
    WINDOW turn AS (PARTITION BY poller_id ORDER BY polled_at, poll_id)
)
SELECT poller_id, first(poll_id ORDER BY polled_at, poll_id) AS first_poll_id,
    min(polled_at) AS started_at, max(polled_at) AS last_failed_at, count(*) AS failed_polls,
    last(next_at ORDER BY polled_at, poll_id) AS recovered_at
FROM numbered
WHERE outcome <> 'ok'
GROUP BY poller_id, spell
HAVING count(*) >= 3
