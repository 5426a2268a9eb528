-- uses: pings
SELECT seq, vid, rt, event_time, if(high_delay_risk, 'enter', 'exit') AS transition
FROM pings
QUALIFY high_delay_risk <> lag(high_delay_risk, 1, false) OVER (PARTITION BY vid ORDER BY seq)
