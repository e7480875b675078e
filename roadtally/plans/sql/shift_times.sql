-- The local GPS times eight hours later, and one day earlier.
-- uses: track_points
SELECT
    seq,
    point_no,
    strftime(local_ts + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS hours_shifted,
    strftime(coalesce(local_ts, TIMESTAMP '2024-01-31 08:00:00') - INTERVAL 1 DAY, '%Y-%m-%d %H:%M:%S') AS days_shifted
FROM (SELECT *, ts + INTERVAL 8 HOUR AS local_ts FROM track_points)
