-- Every message with its readings or its reason for rejection.
-- uses: accepted_messages
SELECT seq, error, device_id, vclid, fuel, odometer, gate_state, engine, acc
FROM checked_messages LEFT JOIN accepted_messages USING (seq)
