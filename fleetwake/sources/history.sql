-- The stored history with its time in UTC.
SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time)
FROM bus_history
