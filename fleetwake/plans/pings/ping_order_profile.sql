-- uses: enriched_pings
SELECT vid, count(*) AS pings,
    count(*) FILTER (elapsed_s > 0) AS advanced,
    count(*) FILTER (elapsed_s = 0 AND distance_m = 0) AS repeated,
    count(*) FILTER (elapsed_s = 0 AND distance_m > 0) AS moved_same_minute,
    count(*) FILTER (elapsed_s < 0) AS late,
    coalesce(max(-elapsed_s) FILTER (elapsed_s < 0), 0) AS max_rewind_s
FROM enriched_pings
GROUP BY vid
