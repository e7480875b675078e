-- Every packet with its status, time of arrival and fault list.
WITH documents AS (
    SELECT seq, make_timestamp(epoch_us(received_at)) AS received_at, try_cast(try(decode(value)) AS JSON) AS doc
    FROM packets
), laid_out AS (
    SELECT seq, received_at, CASE WHEN json_type(doc) = 'OBJECT'
        AND list_has_all(['OBJECT', 'NULL'], json_type(doc, ['$.base_info', '$.work_status']))
        AND list_has_all(['ARRAY', 'NULL'], json_type(doc, '$.work_status.*'))
        AND list_has_all(
            ['VARCHAR', 'NULL'],
            json_type(doc, ['$.device_id']) || json_type(doc, '$.base_info.*') || json_type(doc, '$.work_status.*[*]')
        ) THEN doc END AS packet
    FROM documents
), members AS (
    SELECT
        *,
        packet ->> '$.base_info.kmxTimeStamp3' AS code_text,
        packet ->> '$.base_info."MsgTime@long"' AS time_text,
        CASE WHEN regexp_full_match(code_text, '[+-]?[0-9]+') THEN try_cast(code_text AS INTEGER) END AS code,
        CASE WHEN regexp_full_match(time_text, '[+-]?[0-9]+') THEN try_cast(time_text AS BIGINT) END AS millis,
        CASE WHEN millis BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamp(millis * 1000) END AS sent_at,
        try_cast(packet ->> '$.work_status."TY_0002_00_1193_2@string"[0]' AS JSON) AS faults
    FROM laid_out
)
SELECT
    seq,
    CASE
        WHEN packet IS NULL THEN 'undecodable'
        WHEN code_text IS NOT NULL AND code IS NULL THEN 'bad_code'
        WHEN code IS NULL OR NOT (code = 18 OR code > 10000) THEN 'ignored'
        WHEN sent_at IS NULL THEN 'bad_time'
        WHEN code > 10000 THEN 'HB'
        WHEN json_type(faults) IS DISTINCT FROM 'ARRAY' THEN 'bad_faults'
        ELSE 'FC'
    END AS status,
    packet ->> 'device_id' AS vclid,
    code,
    sent_at,
    strftime(sent_at + INTERVAL 8 HOUR, '%Y-%m-%d') AS datetime,
    CASE WHEN status = 'FC' THEN json_array_length(faults)::INTEGER END AS fault_count,
    received_at,
    faults
FROM members
