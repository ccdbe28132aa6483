-- uses: validated_samples
SELECT seq, sensor_id, ts_smp, ts_ing, hr, "temp", spo2, battery
FROM validated_samples
WHERE sensor_id IS NOT NULL AND NOT starts_with(flags, 'TS_')
