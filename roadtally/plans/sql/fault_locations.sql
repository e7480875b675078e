-- Each fault with its vehicle's last point at or before it.
-- uses: fault_events, clean_track
SELECT f.vclid, sent_at, fault_code, ts, lon, lat, v, date_diff('millisecond', ts, sent_at) AS age_ms
FROM fault_events f ASOF LEFT JOIN clean_track t ON t.vclid = f.vclid AND sent_at >= ts
