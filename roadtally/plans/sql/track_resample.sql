-- Every trip on the whole minutes.
-- uses: trips
WITH ticks AS (
    SELECT
        vclid,
        start_ts,
        unnest(generate_series(date_trunc('minute', start_ts), end_ts, INTERVAL 1 MINUTE)) AS minute_ts
    FROM trips
), framed AS (
    SELECT t.vclid, minute_ts, a, b, a.ts = minute_ts AS observed, epoch(minute_ts - a.ts) / epoch(b.ts - a.ts) AS share
    FROM ticks t
    ASOF JOIN clean_track a ON a.vclid = t.vclid AND minute_ts >= a.ts
    ASOF JOIN clean_track b ON b.vclid = t.vclid AND minute_ts <= b.ts
    WHERE minute_ts >= start_ts
)
SELECT
    vclid,
    minute_ts,
    IF(observed, a.lon, a.lon + (b.lon - a.lon) * share) AS lon,
    IF(observed, a.lat, a.lat + (b.lat - a.lat) * share) AS lat,
    a.v AS v,
    observed
FROM framed
