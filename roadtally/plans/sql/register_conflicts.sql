-- The validity periods that began while other vehicles had the same plate or terminal.
-- uses: vehicle_history
WITH periods AS (
    SELECT *, coalesce(valid_from, '-infinity') AS since, coalesce(valid_to, 'infinity') AS until
    FROM vehicle_history UNPIVOT (value FOR field IN (plate, imei))
    WHERE value <> ''
)
SELECT p.vclid, field, value, p.valid_from, p.valid_to, count(*) AS other_holders
FROM periods p JOIN periods other USING (field, value)
WHERE (other.since, other.vclid) < (p.since, p.vclid) AND other.until > p.since
GROUP BY ALL
