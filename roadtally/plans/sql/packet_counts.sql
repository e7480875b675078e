-- Heartbeats and faults per vehicle and day.
-- uses: packet_increments
SELECT flag, first(vclid ORDER BY seq) AS vclid, datetime, type, count(*) AS amount
FROM packet_increments
GROUP BY flag, datetime, type
