-- Distance and fuel per vehicle and day.
-- uses: fuel_legs, current_vehicles
SELECT
    l.vclid,
    strftime(ts + INTERVAL 8 HOUR, '%Y-%m-%d') AS datetime,
    IF(c.vclid IS NULL, '', plate) AS plate,
    count(*) AS legs,
    sum(km) AS km,
    sum(litres) AS litres,
    sum(IF(l.km = 0, l.litres, 0)) AS standing_litres,
    100 * sum(l.litres) / nullif(sum(l.km), 0) AS per_100km
FROM fuel_legs l LEFT JOIN current_vehicles c ON c.vclid = l.vclid
GROUP BY ALL
