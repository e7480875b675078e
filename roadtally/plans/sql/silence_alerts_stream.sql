-- The arrivals that are followed by over twelve hours of silence.
-- uses: decoded_packets
SELECT
    vclid,
    received_at AS last_heard_at,
    received_at + INTERVAL 12 HOUR AS alert_at,
    lead(received_at) OVER (PARTITION BY vclid ORDER BY received_at) AS resumed_at
FROM decoded_packets
WHERE vclid IS NOT NULL
QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM decoded_packets)) > alert_at
