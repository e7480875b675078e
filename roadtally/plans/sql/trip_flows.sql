-- The trips between different zones.
-- uses: trips
SELECT
    floor(start_lon::DECIMAL(18, 6) * 10) || ':' || floor(start_lat::DECIMAL(18, 6) * 10) AS origin,
    floor(end_lon::DECIMAL(18, 6) * 10) || ':' || floor(end_lat::DECIMAL(18, 6) * 10) AS destination,
    count(*) AS trips,
    count(DISTINCT vclid) AS vehicles,
    median(epoch(end_ts - start_ts)) AS median_seconds,
    avg(km) AS mean_km
FROM trips
WHERE origin <> destination
GROUP BY ALL
