-- The messages whose arrival number is not yet an id in the history, with their time in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at)
FROM ping_messages
WHERE seq NOT IN (SELECT id FROM bus_history)
