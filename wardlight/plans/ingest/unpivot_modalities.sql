-- uses: validated_samples
SELECT seq, sensor_id, date_trunc('millisecond', ts_smp) AS ts_smp, ts_ing, flags, modality, value
FROM validated_samples JOIN validate_measurements USING (seq)
WHERE sensor_id IS NOT NULL
