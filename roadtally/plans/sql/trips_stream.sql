-- The stream ends with the trips that the batch job finds.
-- uses: trips
SELECT vclid, start_ts, end_ts, points, max_v FROM trips
