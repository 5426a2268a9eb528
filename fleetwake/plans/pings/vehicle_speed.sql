-- uses: enriched_pings
SELECT seq, vid, event_time, prev_seq, distance_m, elapsed_s, velocity_kmh, high_delay_risk
FROM enriched_pings
