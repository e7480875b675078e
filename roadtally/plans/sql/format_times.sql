-- The packets' send times as text.
-- uses: packet_ingest
SELECT
    seq,
    coalesce(strftime(sent_at + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S'), '') AS local_time,
    coalesce(strftime(sent_at, '%Y-%m-%d %H:%M:%S'), '') AS utc_time,
    coalesce(datetime, '') AS local_day
FROM packet_ingest
