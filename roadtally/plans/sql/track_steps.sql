-- Each clean point with the step that led to it and the start of its trip.
-- uses: clean_track
WITH steps AS (
    SELECT
        *,
        lag(lon) OVER w AS prev_lon,
        lag(lat) OVER w AS prev_lat,
        date_diff('second', lag(ts) OVER w, ts) AS gap,
        coalesce(gap > 600, true) AS starts_trip,
        IF(starts_trip, NULL, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(lat - prev_lat) / 2), 2)
            + cos(radians(prev_lat)) * cos(radians(lat)) * pow(sin(radians(lon - prev_lon) / 2), 2))))) AS step_km,
        step_km / (gap / 3600) AS kmh
    FROM clean_track
    WINDOW w AS (PARTITION BY vclid ORDER BY ts)
)
SELECT *, max(IF(starts_trip, ts, NULL)) OVER (PARTITION BY vclid ORDER BY ts) AS trip FROM steps
