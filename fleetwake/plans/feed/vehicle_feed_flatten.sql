-- uses: feed_pings
SELECT poll_id, array_index, polled_at, vid, tmstmp, lat, lon, rt, rtdir, des
FROM feed_pings
