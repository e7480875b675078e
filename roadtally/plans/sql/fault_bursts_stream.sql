-- The six-hour windows with six faults or more.
-- uses: packet_ingest
SELECT
    vclid,
    date_trunc('hour', sent_at) - to_hours(hours_back) AS window_start,
    count(*) AS packets,
    sum(fault_count)::BIGINT AS faults
FROM (SELECT *, unnest(range(6)) AS hours_back FROM packet_ingest WHERE fault_count > 0 AND vclid IS NOT NULL)
GROUP BY ALL
HAVING faults >= 6
