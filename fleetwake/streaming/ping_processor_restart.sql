-- uses: enriched_pings
SELECT vid, count(*) FILTER (NOT too_long) AS history_rows,
    coalesce(sum(velocity_kmh) FILTER (NOT too_long), 0) AS speed_sum,
    max(seq) AS status_seq, arg_max(velocity_kmh, seq) AS status_velocity
FROM enriched_pings
GROUP BY vid
