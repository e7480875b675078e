-- Each day's ten vehicles with the most faults.
-- uses: packet_counts, current_vehicles
SELECT
    datetime,
    (row_number() OVER (PARTITION BY datetime ORDER BY amount DESC, p.vclid))::INTEGER AS place,
    p.vclid,
    IF(c.vclid IS NULL, '', plate) AS plate,
    amount,
    amount / sum(amount) OVER (PARTITION BY datetime) AS share
FROM packet_counts p LEFT JOIN current_vehicles c ON c.vclid = p.vclid
WHERE type = 'FC' AND p.vclid <> 'null'
QUALIFY place <= 10
