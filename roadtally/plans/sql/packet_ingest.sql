-- Every packet with its status.
-- uses: decoded_packets
SELECT * EXCLUDE (received_at, faults) FROM decoded_packets
