-- The changes of door, engine and ignition state.
-- uses: clean_track
WITH openings AS (
    SELECT *, lag(new_value) OVER (PARTITION BY vclid, signal ORDER BY ts) AS old_value
    FROM clean_track UNPIVOT (new_value FOR signal IN (gate_state, engine, acc))
    WHERE new_value <> ''
    QUALIFY old_value IS DISTINCT FROM new_value
)
SELECT
    vclid, signal, ts, old_value, new_value, lon, lat,
    date_diff('second', lag(ts) OVER (PARTITION BY vclid, signal ORDER BY ts), ts) AS held_seconds
FROM openings
QUALIFY held_seconds IS NOT NULL
