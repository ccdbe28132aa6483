SELECT seq, sensor_id, ts_smp, ts_ing, value, flag_type_code,
       coalesce(flag_type_code = 0 AND value > 40 AND NOT isnan(value), false) AS is_high_temp
FROM vitals_history
WHERE modality = 'temp'
