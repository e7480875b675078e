-- The runs of clean points without a gap above ten minutes.
-- uses: track_steps
SELECT
    vclid,
    trip AS start_ts,
    max(ts) AS end_ts,
    arg_min(lon, ts) AS start_lon,
    arg_min(lat, ts) AS start_lat,
    arg_max(lon, ts) AS end_lon,
    arg_max(lat, ts) AS end_lat,
    count(*) AS points,
    sum(IF(kmh <= 200, step_km, 0)) AS km,
    max(v) AS max_v
FROM track_steps
GROUP BY vclid, trip
