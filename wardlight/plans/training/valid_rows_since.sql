-- uses: deployed_models
SELECT seq, modality, sensor_id, ts_smp, ts_ing, value, flag_type_code
FROM vitals_history
WHERE flag_type_code = 0
  AND ts_ing >= (SELECT train_start_ts FROM deployed_models WHERE kind = 'mean')
