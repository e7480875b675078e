-- Each vehicle's last clean point.
-- uses: clean_track, current_vehicles
SELECT
    t.vclid,
    IF(c.vclid IS NULL, '', plate) AS plate,
    IF(c.vclid IS NULL, '', imei) AS imei,
    ts, lon, lat, v, engine,
    date_diff('second', ts, TIMESTAMP '2024-01-31') AS age_seconds
FROM clean_track t LEFT JOIN current_vehicles c ON c.vclid = t.vclid
QUALIFY ts = max(ts) OVER (PARTITION BY t.vclid)
