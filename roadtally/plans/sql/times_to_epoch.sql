-- The GPS times as epoch milliseconds, or else unchanged.
-- uses: track_points
SELECT seq, point_no, coalesce(epoch_ms(ts)::VARCHAR, gpstime) AS epoch_text FROM track_points
