-- The GPS times as instants, with the time of the run for bad ones.
-- uses: track_points
SELECT seq, point_no, gpstime, coalesce(ts, TIMESTAMP '2024-01-31') AS parsed_at, ts IS NULL AS filled FROM track_points
