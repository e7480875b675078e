-- Every channel, and how often its first sample is a number.
-- uses: checked_messages
WITH channels AS (
    SELECT received_at, unnest(json_keys(doc, '$.Parameter')) AS channel, unnest(doc -> '$.Parameter.*') AS samples
    FROM checked_messages
    WHERE json_type(doc, '$.Parameter') = 'OBJECT'
), readings AS (
    SELECT
        *,
        samples ->> '$[0].Value' AS reading,
        CASE WHEN json_type(samples, '$[0].Value') = 'DOUBLE' OR regexp_full_match(reading, '-?[0-9]+([.][0-9]+)?')
            THEN reading::DOUBLE END AS number
    FROM channels
)
SELECT
    channel,
    count(*) AS messages,
    count(reading) AS sampled,
    count(number) AS numeric,
    min(number) AS min_value,
    max(number) AS max_value,
    min(received_at) AS first_received_at
FROM readings
GROUP BY channel
