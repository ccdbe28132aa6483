SELECT sensor_id, ts_smp, modality, ts_ing, seq, value, flag_type_code,
       count(DISTINCT seq) OVER reading AS transmissions
FROM vitals_history
WHERE flag_type_code IN (0, 1, 2) AND ts_smp IS NOT NULL
WINDOW reading AS (PARTITION BY sensor_id, ts_smp, modality)
QUALIFY row_number() OVER (reading ORDER BY ts_ing DESC, seq DESC) = 1
