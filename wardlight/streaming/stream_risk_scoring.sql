-- uses: validated_samples, deployed_models
SELECT seq, sensor_id, date_trunc('millisecond', ts_smp) AS ts_smp, model_version,
       1 / (1 + exp(-(intercept + w_hr * hr + w_temp * "temp" + w_spo2 * spo2))) AS risk
FROM validated_samples JOIN deployed_models ON kind = 'logistic'
WHERE sensor_id IS NOT NULL AND flags IN ('', 'battery_INV', 'battery_NAN')
