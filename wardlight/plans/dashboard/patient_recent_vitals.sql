-- uses: recent_vitals
SELECT patient_id, r.*
FROM recent_vitals r JOIN patient_sensors USING (sensor_id)
WHERE start_date <= ts_smp AND (end_date IS NULL OR ts_smp < end_date)
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, ts_smp ORDER BY start_date DESC, patient_id DESC
) = 1
