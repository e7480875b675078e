-- The rows of all four feeds, with their payloads as bytes.
SELECT source, seq, make_timestamp(epoch_us(received_at)) AS received_at, payload
FROM (
    SELECT 'telemetry' AS source, seq, received_at, encode(value) AS payload FROM telemetry
    UNION ALL SELECT 'heartbeat_bundles', seq, received_at, encode(value) FROM heartbeat_bundles
    UNION ALL SELECT 'fault_bundles', seq, received_at, encode(value) FROM fault_bundles
    UNION ALL SELECT 'packets', seq, received_at, value FROM packets
)
