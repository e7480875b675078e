-- Messages and bytes per feed and five minutes.
-- uses: raw_deliveries
SELECT
    source,
    time_bucket(INTERVAL 5 MINUTE, received_at) AS window_start,
    count(*) AS messages,
    count(*) - count(payload) AS null_messages,
    sum(coalesce(octet_length(payload), 0))::BIGINT AS total_bytes,
    max(coalesce(octet_length(payload), 0)) AS max_bytes
FROM raw_deliveries
GROUP BY ALL
