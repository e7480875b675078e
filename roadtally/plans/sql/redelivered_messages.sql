-- The rows that repeat an earlier payload of their feed.
-- uses: raw_deliveries
SELECT
    source,
    seq,
    first_value(seq) OVER w AS first_seq,
    row_number() OVER w - 1 AS copy_no,
    floor(date_diff('microsecond', first_value(received_at) OVER w, received_at) / 1000)::BIGINT AS delay_ms
FROM raw_deliveries
WHERE payload IS NOT NULL
WINDOW w AS (PARTITION BY source, payload ORDER BY seq)
QUALIFY copy_no > 0
