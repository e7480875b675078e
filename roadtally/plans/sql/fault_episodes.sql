-- The runs of one code on one vehicle without a gap above 24 hours.
-- uses: fault_events
WITH steps AS (
    SELECT *, epoch_ms(sent_at) - epoch_ms(lag(sent_at) OVER (PARTITION BY vclid, fault_code ORDER BY sent_at)) AS gap
    FROM fault_events
), numbered AS (
    SELECT *, count(*) FILTER (gap > 24 * 3600 * 1000) OVER (PARTITION BY vclid, fault_code ORDER BY sent_at) AS episode
    FROM steps
)
SELECT
    vclid,
    fault_code,
    min(sent_at) AS first_at,
    max(sent_at) AS last_at,
    count(*) AS reports,
    first(gap ORDER BY sent_at) AS quiet_ms
FROM numbered
GROUP BY vclid, fault_code, episode
