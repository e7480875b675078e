-- Every raw message as JSON, with the reason for rejecting it, if any.
WITH documents AS (
    SELECT
        seq,
        make_timestamp(epoch_us(received_at)) AS received_at,
        CASE WHEN json_valid(value) THEN value::JSON END AS doc
    FROM telemetry
), channels AS (
    SELECT seq, channel LIKE 'TY_0002_00_4%' AS holds_points, doc -> 'Parameter' -> channel AS samples
    FROM (
        SELECT *, unnest([
            'J_0001_00_250_Timing@double', 'J_0001_EE_917_Timing@double', 'TY_0002_00_16@int', 'TY_0002_00_15@int',
            'TY_0002_00_12@int', 'TY_0002_00_4@string', 'TY_0002_00_4_GeoAltitude@double'
        ]) AS channel
        FROM documents
    )
), shapes AS (
    SELECT
        seq,
        bool_or(
            json_type(samples) NOT IN ('ARRAY', 'NULL')
            OR NOT list_has_all(['OBJECT', 'NULL'], json_type(samples, '$[*]'))
            OR CASE WHEN holds_points THEN
                NOT list_has_all(['ARRAY', 'NULL'], json_type(samples, '$[*].Value'))
                OR NOT list_has_all(['OBJECT', 'NULL'], json_type(samples, '$[*].Value[*]'))
                OR list_has_any(['ARRAY', 'OBJECT'], json_type(samples, '$[*].Value[*].*'))
            ELSE list_has_any(['ARRAY', 'OBJECT'], json_type(samples, '$[*].Value')) END
        ) AS misshapen,
        bool_or(json_type(samples) = 'ARRAY' AND json_array_length(samples) = 0) AS has_empty
    FROM channels
    GROUP BY seq
)
SELECT
    documents.*,
    CASE
        WHEN json_type(doc, '$.Parameter') IS DISTINCT FROM 'OBJECT' OR misshapen THEN 'bad_json'
        WHEN coalesce(length(doc ->> 'DeviceID'), 0) < 4 THEN 'bad_device'
        WHEN has_empty THEN 'empty_samples'
    END AS error
FROM documents JOIN shapes USING (seq)
