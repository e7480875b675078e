-- The register as validity periods.
WITH entries AS (
    SELECT vcl_id AS vclid, vcl_no AS plate, tmnlil_tmnl_id AS imei, make_timestamp(epoch_us(added_at)) AS valid_from
    FROM vehicles
    WHERE vcl_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY vcl_id, added_at ORDER BY plate DESC NULLS LAST, imei DESC NULLS LAST) = 1
), changes AS (
    SELECT * FROM entries
    WINDOW w AS (PARTITION BY vclid ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER w = 1
        OR plate IS DISTINCT FROM lag(plate) OVER w
        OR imei IS DISTINCT FROM lag(imei) OVER w
)
SELECT vclid, (row_number() OVER w)::INTEGER AS version, plate, imei, valid_from, lead(valid_from) OVER w AS valid_to
FROM changes
WINDOW w AS (PARTITION BY vclid ORDER BY valid_from NULLS FIRST)
