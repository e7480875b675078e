-- Each vehicle's latest entry in the register.
SELECT vcl_id AS vclid, vcl_no AS plate, tmnlil_tmnl_id AS imei
FROM vehicles
WHERE vcl_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY vcl_id ORDER BY added_at DESC NULLS LAST, vcl_no DESC NULLS LAST, tmnlil_tmnl_id DESC NULLS LAST
) = 1
