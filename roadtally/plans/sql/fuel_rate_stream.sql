-- The stream ends with what the batch job computes.
-- uses: fuel_rate
SELECT * FROM fuel_rate
