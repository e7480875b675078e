-- Fuel use per 100 km against the device's previous message.
-- uses: accepted_messages
WITH paired AS (
    SELECT
        *,
        lag(fuel, 1, 0) OVER by_arrival AS prev_fuel,
        lag(odometer, 1, 0) OVER by_arrival AS prev_odometer,
        (fuel - prev_fuel) / (odometer - prev_odometer) * 100 AS rate
    FROM accepted_messages
    WINDOW by_arrival AS (PARTITION BY device_id ORDER BY seq)
)
SELECT
    seq,
    device_id,
    prev_fuel,
    prev_odometer,
    CASE WHEN prev_fuel = 0 OR prev_odometer = 0 OR odometer <= prev_odometer THEN ''
        ELSE IF(rate < 0, '-', '') || IF(abs(rate) < 0.001, 0, abs(rate))::VARCHAR::DECIMAL(38, 2) END AS real_time_fuel
FROM paired
