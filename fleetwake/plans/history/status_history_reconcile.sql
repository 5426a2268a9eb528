SELECT status_key, seq AS status_seq, max(id) AS history_id,
    CASE
        WHEN seq IS NULL THEN 'no_status'
        WHEN max(id) IS NULL THEN 'no_history'
        WHEN seq = max(id) THEN 'match'
        WHEN seq < max(id) THEN 'status_behind'
        ELSE 'status_ahead'
    END AS verdict,
    count(id) FILTER (seq IS NULL OR id > seq) AS missed_rows
FROM (SELECT 'bus:' || vehicle_id AS status_key, id FROM bus_history)
FULL JOIN vehicle_status USING (status_key)
GROUP BY status_key, seq
