-- Each poll once, with its body as a document if that is a well-formed object.
SELECT DISTINCT poll_id, poller_id, make_timestamp(epoch_us(polled_at)) AS polled_at, http_status,
    CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
        THEN regexp_replace(
            body, '("(?:vid|tmstmp|lat|lon|rt|rtdir|des)"\s*:\s*)(-?\d[\d.eE+-]*)', '\1"\2"', 'g')
    END AS doc
FROM vehicle_responses
