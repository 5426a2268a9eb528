-- uses: fix_steps
SELECT vehicle_id, event_time::DATE AS event_date, count(*) AS fixes,
    coalesce(sum(step_m) FILTER (driven), 0) / 1000 AS distance_km,
    coalesce(sum(step_s) FILTER (driven), 0) AS service_s,
    coalesce(sum(step_s) FILTER (driven AND step_m <= 20), 0) AS idle_s,
    count(*) FILTER (step_s <= 300 AND NOT driven) AS jumps
FROM (SELECT *, step_s <= 300 AND step_kmh <= 100 AS driven FROM fix_steps)
GROUP BY ALL
