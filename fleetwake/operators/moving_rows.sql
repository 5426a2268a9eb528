-- History rows of running buses.
-- uses: history
SELECT *
FROM history
WHERE event_time IS NOT NULL AND speed BETWEEN 1 AND 100
