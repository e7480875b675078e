-- Each device's odometer distance against the GPS distance between the ends of its legs.
-- uses: fuel_legs
WITH compared AS (
    SELECT l.*, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS straight_km
    FROM fuel_legs l
    JOIN clean_track a ON a.vclid = l.vclid AND a.ts = l.ts - to_seconds(seconds)
    JOIN clean_track b ON b.vclid = l.vclid AND b.ts = l.ts
)
SELECT
    device_id,
    vclid,
    count(*) AS legs,
    sum(km) AS odometer_km,
    sum(straight_km) AS gps_km,
    greatest(odometer_km, gps_km) >= 10 AND abs(odometer_km - gps_km) > 0.1 * gps_km AS suspect
FROM compared
WHERE straight_km <= seconds / 18
GROUP BY device_id, vclid
