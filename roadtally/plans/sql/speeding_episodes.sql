-- Driving above 80 km/h for a minute or more.
-- uses: track_steps, current_vehicles
WITH episodes AS (
    SELECT
        vclid,
        min(ts) AS start_ts,
        max(ts) AS end_ts,
        max(v) AS max_v,
        first(lon ORDER BY v DESC, ts) AS peak_lon,
        first(lat ORDER BY v DESC, ts) AS peak_lat
    FROM (SELECT *, count_if(v <= 80) OVER (PARTITION BY vclid ORDER BY ts) AS breaks FROM track_steps)
    WHERE v > 80
    GROUP BY vclid, trip, breaks
)
SELECT e.vclid, start_ts, end_ts, IF(c.vclid IS NULL, '', plate) AS plate, max_v, peak_lon, peak_lat
FROM episodes e LEFT JOIN current_vehicles c ON c.vclid = e.vclid
WHERE date_diff('second', start_ts, end_ts) >= 60
