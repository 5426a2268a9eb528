-- The messages with their time of arrival in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at)
FROM ping_messages
