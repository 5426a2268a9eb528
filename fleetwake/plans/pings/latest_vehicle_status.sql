-- uses: enriched_pings
SELECT 'bus:' || vid AS status_key, rt AS route, des AS dest, velocity_kmh AS velocity,
    CASE WHEN high_delay_risk THEN 'True' ELSE 'False' END AS risk,
    tmstmp AS last_updated, seq, received_at AS written_at
FROM enriched_pings
WHERE is_newest
