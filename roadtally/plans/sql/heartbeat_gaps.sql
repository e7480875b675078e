-- The pauses of over twelve hours between heartbeats.
-- uses: decoded_packets, clean_track
WITH gaps AS (
    SELECT
        vclid,
        sent_at AS gap_start,
        lead(sent_at) OVER (PARTITION BY vclid ORDER BY sent_at) AS gap_end,
        date_diff('millisecond', gap_start, gap_end) AS gap_ms
    FROM decoded_packets
    WHERE status = 'HB' AND vclid IS NOT NULL
        AND sent_at BETWEEN received_at - INTERVAL 30 DAY AND received_at + INTERVAL 1 HOUR
    QUALIFY gap_ms > 12 * 3600 * 1000
)
SELECT
    *,
    (SELECT count(*) FROM clean_track t WHERE t.vclid = gaps.vclid AND v >= 1 AND ts > gap_start AND ts < gap_end)
        AS moving_points
FROM gaps
