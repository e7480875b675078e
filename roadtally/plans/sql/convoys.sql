-- The pairs that moved within 200 m of each other in ten minutes of a day or more.
-- uses: track_resample
SELECT
    a.vclid AS vclid_a,
    b.vclid AS vclid_b,
    strftime(minute_ts + INTERVAL 8 HOUR, '%Y-%m-%d') AS datetime,
    count(*) AS minutes,
    min(minute_ts) AS first_ts,
    max(minute_ts) AS last_ts
FROM track_resample a JOIN track_resample b USING (minute_ts)
WHERE a.vclid < b.vclid AND a.v >= 10 AND b.v >= 10
    AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 0.2
GROUP BY ALL
HAVING count(*) >= 10
