-- One row per heartbeat packet and per listed fault.
-- uses: decoded_packets
SELECT
    seq,
    event_no::INTEGER AS event_no,
    CASE WHEN status = 'FC' AND regexp_full_match(faults -> event_no ->> 'code', '[+-]?[0-9]+')
        THEN try_cast(faults -> event_no ->> 'code' AS INTEGER) END AS fault_code,
    coalesce(vclid, 'null') || datetime || status AS flag,
    vclid,
    datetime,
    status AS type
FROM (SELECT *, unnest(range(IF(status = 'HB', 1, fault_count))) AS event_no FROM decoded_packets)
