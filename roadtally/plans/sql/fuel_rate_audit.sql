-- Why each device's rates were blank or negative.
-- uses: fuel_rate
SELECT
    device_id,
    count(*) AS messages,
    count(*) FILTER (NOT has_previous) AS no_previous,
    count(*) FILTER (has_previous AND odometer = prev_odometer) AS no_distance,
    count(*) FILTER (has_previous AND odometer < prev_odometer) AS went_back,
    count(*) FILTER (real_time_fuel <> '' AND fuel < prev_fuel) AS negative,
    count(*) FILTER (real_time_fuel <> '' AND fuel >= prev_fuel) AS sound
FROM (
    SELECT *, prev_fuel <> 0 AND prev_odometer <> 0 AS has_previous
    FROM fuel_rate JOIN accepted_messages USING (seq, device_id)
)
GROUP BY device_id
