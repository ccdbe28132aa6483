-- uses: valid_readings
SELECT sensor_id, modality, v.value, v.ts_smp AS value_ts, r.flag_type_code AS last_code,
       r.ts_ing AS last_ing
FROM (
    SELECT DISTINCT ON (sensor_id, modality) * FROM vitals_history ORDER BY ts_ing DESC, seq DESC
) r
LEFT JOIN (
    SELECT DISTINCT ON (sensor_id, modality) *
    FROM valid_readings
    ORDER BY ts_smp DESC, ts_ing DESC, seq DESC
) v USING (sensor_id, modality)
