-- uses: decoded_messages
SELECT time_bucket(INTERVAL 5 MINUTE, received_at) AS "time", count(*) AS messages,
    count(*) FILTER (fault = 'malformed_json') AS malformed_json,
    count(*) FILTER (fault = 'missing_vid') AS missing_vid,
    count(*) FILTER (fault = 'bad_coordinate') AS bad_coordinate,
    count(*) FILTER (fault = 'bad_timestamp') AS bad_timestamp,
    count(fault) / count(*) AS reject_share
FROM decoded_messages
GROUP BY ALL
