-- The heartbeat and fault packets of the last 24 hours.
-- uses: packet_ingest
SELECT seq, vclid, status, sent_at FROM packet_ingest WHERE status IN ('HB', 'FC') AND sent_at >= TIMESTAMP '2024-01-30'
