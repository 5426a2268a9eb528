-- The valid messages with their downtown flag.
-- uses: decoded_messages
SELECT *,
    latitude BETWEEN 41.875 AND 41.890 AND longitude BETWEEN -87.635 AND -87.615 AS high_delay_risk
FROM decoded_messages
WHERE fault IS NULL
