-- The legs more than six median absolute deviations above their vehicle's median.
-- uses: fuel_legs
WITH rates AS (
    SELECT vclid, ts, litres / km * 100 AS per_100km, median(per_100km) OVER (PARTITION BY vclid) AS usual
    FROM fuel_legs
    WHERE km >= 0.5
    QUALIFY count(*) OVER (PARTITION BY vclid) >= 20
)
SELECT *, median(abs(per_100km - usual)) OVER (PARTITION BY vclid) AS spread
FROM rates
QUALIFY spread > 0 AND per_100km > usual + 6 * spread
