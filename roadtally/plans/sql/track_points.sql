-- Every GPS point, paired with its altitude and rounded.
-- uses: accepted_messages
WITH pairs AS (
    SELECT *, unnest(range(len(positions))) AS point_no, unnest(positions) AS p, unnest(altitudes) AS a
    FROM accepted_messages
    WHERE len(positions) = len(altitudes)
), numbers AS (
    SELECT *, [
        CASE WHEN regexp_full_match(x, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(try_cast(x AS DOUBLE))
            THEN try_cast(x AS DOUBLE) END
        FOR x IN [p ->> 'Lo', p ->> 'La', a ->> 'Altitude', p ->> 'Direction', p ->> 'Speed']
    ] AS n
    FROM pairs
)
SELECT
    seq,
    point_no::INTEGER AS point_no,
    vclid,
    p ->> 'PstnTime' AS gpstime,
    CASE WHEN strftime(try_cast(gpstime AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = gpstime
        THEN try_cast(gpstime AS TIMESTAMP) - INTERVAL 8 HOUR END AS ts,
    printf('%.6f', n[1])::DOUBLE AS lon,
    printf('%.6f', n[2])::DOUBLE AS lat,
    printf('%.1f', n[3])::DOUBLE AS alt,
    printf('%.1f', n[4])::DOUBLE AS ang,
    printf('%.1f', n[5])::DOUBLE AS v,
    gate_state,
    engine,
    acc
FROM numbers
