-- The runs of points with the door open at 10 km/h or more.
-- uses: clean_track
WITH marked AS (
    SELECT
        *,
        gate_state = '1' AND v >= 10 AS exposed,
        date_diff('second', lag(ts) OVER (PARTITION BY vclid ORDER BY ts), ts) AS gap
    FROM clean_track
    WHERE gate_state <> ''
), numbered AS (
    SELECT *, count(*) FILTER (NOT exposed OR gap > 600) OVER (PARTITION BY vclid ORDER BY ts) AS breaks FROM marked
)
SELECT
    vclid,
    min(ts) AS start_ts,
    max(ts) AS end_ts,
    count(*) AS points,
    max(v) AS max_v,
    arg_min(lon, ts) AS lon,
    arg_min(lat, ts) AS lat
FROM numbered
WHERE exposed
GROUP BY vclid, breaks
