-- The accepted messages, read from the first sample of each channel.
-- uses: checked_messages
SELECT
    seq,
    received_at,
    doc ->> 'DeviceID' AS device_id,
    substr(device_id, 5) AS vclid,
    CASE
        WHEN json_type(litres) = 'DOUBLE'
            THEN IF(abs(litres::DOUBLE) >= 0.001 AND abs(litres::DOUBLE) < 1e7, litres::DOUBLE, 0)
        WHEN regexp_full_match(litres ->> '$', '-?[0-9]+([.][0-9]+)?') THEN (litres ->> '$')::DOUBLE
        ELSE 0
    END AS fuel,
    CASE
        WHEN json_type(km) = 'DOUBLE'
            THEN IF(abs(km::DOUBLE) >= 0.001 AND abs(km::DOUBLE) < 1e7, km::DOUBLE, 0)
        WHEN regexp_full_match(km ->> '$', '-?[0-9]+([.][0-9]+)?') THEN (km ->> '$')::DOUBLE
        ELSE 0
    END AS odometer,
    coalesce(doc ->> '$.Parameter."TY_0002_00_16@int"[0].Value', '') AS gate_state,
    coalesce(doc ->> '$.Parameter."TY_0002_00_15@int"[0].Value', '') AS engine,
    coalesce(doc ->> '$.Parameter."TY_0002_00_12@int"[0].Value', '') AS acc,
    doc -> '$.Parameter."TY_0002_00_4@string"[0].Value[*]' AS positions,
    doc -> '$.Parameter."TY_0002_00_4_GeoAltitude@double"[0].Value[*]' AS altitudes
FROM (
    SELECT
        *,
        doc -> '$.Parameter."J_0001_00_250_Timing@double"[0].Value' AS litres,
        doc -> '$.Parameter."J_0001_EE_917_Timing@double"[0].Value' AS km
    FROM checked_messages
    WHERE error IS NULL
)
