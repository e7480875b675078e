-- The first valid point of each vehicle and second.
-- uses: track_points
SELECT vclid, ts, seq, point_no, lon, lat, alt, v, gate_state, engine, acc
FROM track_points JOIN checked_messages USING (seq)
WHERE v IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT (lon = 0 AND lat = 0)
    AND ts BETWEEN received_at - INTERVAL 30 DAY AND received_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY vclid, ts ORDER BY seq, point_no) = 1
