-- Standing with the engine running for three minutes or more.
-- uses: track_steps
SELECT
    vclid,
    min(ts) AS start_ts,
    max(ts) AS end_ts,
    date_diff('second', start_ts, end_ts) AS seconds,
    count(*) AS points,
    arg_min(lon, ts) AS lon,
    arg_min(lat, ts) AS lat
FROM (
    SELECT *, engine = '1' AND v < 1 AS idle, count_if(NOT idle) OVER (PARTITION BY vclid ORDER BY ts) AS breaks
    FROM track_steps
)
WHERE idle
GROUP BY vclid, trip, breaks
HAVING seconds >= 180
