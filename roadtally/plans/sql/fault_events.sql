-- The distinct fault codes per vehicle and instant, from packets with a believable clock.
-- uses: packet_increments
SELECT p.vclid, sent_at, fault_code, p.datetime, min(seq) AS seq
FROM decoded_packets p JOIN packet_increments USING (seq)
WHERE p.vclid IS NOT NULL AND fault_code IS NOT NULL
    AND sent_at BETWEEN received_at - INTERVAL 30 DAY AND received_at + INTERVAL 1 HOUR
GROUP BY ALL
