-- uses: attributed_readings
SELECT seq, modality, sensor_id, ts_smp, value, flag_type_code, patient_id, candidates
FROM attributed_readings
