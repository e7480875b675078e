-- Traffic per cell and local hour.
-- uses: clean_track
SELECT
    floor(lon::DECIMAL(18, 6) * 100)::INTEGER AS cell_x,
    floor(lat::DECIMAL(18, 6) * 100)::INTEGER AS cell_y,
    hour(ts + INTERVAL 8 HOUR)::INTEGER AS local_hour,
    count(*) AS points,
    count(DISTINCT vclid) AS vehicles,
    count(*) FILTER (v < 1) AS standing_points,
    avg(v) FILTER (v >= 1) AS mean_v
FROM clean_track
GROUP BY ALL
