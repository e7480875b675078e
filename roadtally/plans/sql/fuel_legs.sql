-- The increments between a device's messages in GPS time order.
-- uses: clean_track
WITH last_points AS (
    SELECT seq, ts, alt FROM clean_track QUALIFY ts = max(ts) OVER (PARTITION BY seq)
)
SELECT
    device_id,
    ts,
    vclid,
    date_diff('second', lag(ts) OVER w, ts) AS seconds,
    odometer - lag(odometer) OVER w AS km,
    fuel - lag(fuel) OVER w AS litres,
    alt - lag(alt) OVER w AS climb
FROM accepted_messages JOIN last_points USING (seq)
WHERE fuel > 0 AND fuel < 1e7 AND odometer > 0 AND odometer < 1e7
WINDOW w AS (PARTITION BY device_id ORDER BY ts)
QUALIFY seconds <= 600 AND km BETWEEN 0 AND seconds / 18 AND litres >= 0
