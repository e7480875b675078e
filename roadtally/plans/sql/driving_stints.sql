-- The runs of moving points without a pause above twenty minutes.
-- uses: clean_track
WITH moving AS (
    SELECT vclid, ts, date_diff('second', lag(ts) OVER (PARTITION BY vclid ORDER BY ts), ts) AS pause
    FROM clean_track
    WHERE v >= 1
)
SELECT
    vclid,
    min(ts) AS start_ts,
    max(ts) AS end_ts,
    date_diff('second', start_ts, end_ts) AS seconds,
    first(pause ORDER BY ts) AS rested_seconds,
    seconds > 4 * 3600 AS overlong
FROM (SELECT *, count(*) FILTER (pause > 1200) OVER (PARTITION BY vclid ORDER BY ts) AS rests FROM moving)
GROUP BY vclid, rests
