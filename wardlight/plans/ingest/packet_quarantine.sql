-- uses: validated_samples
SELECT seq, p.ts_ing, line, CASE WHEN malformed THEN 'malformed' ELSE 'no_sensor' END AS reason,
       flags
FROM packets p JOIN parse_packets USING (seq) JOIN validated_samples v USING (seq)
WHERE v.sensor_id IS NULL
