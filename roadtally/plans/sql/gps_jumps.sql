-- The points that are reached and left at over 200 km/h.
-- uses: track_steps
SELECT vclid, ts, lon, lat, kmh AS kmh_in, lead(kmh) OVER (PARTITION BY vclid ORDER BY ts) AS kmh_out
FROM track_steps
QUALIFY kmh_in > 200 AND kmh_out > 200
