-- Each vehicle's last clean point.
-- uses: clean_track
SELECT vclid, ts, seq, point_no, lon, lat, v, engine FROM clean_track QUALIFY ts = max(ts) OVER (PARTITION BY vclid)
