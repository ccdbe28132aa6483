-- uses: complete_cases, deployed_models
SELECT sensor_id, ts_smp, ts_ing, seq, model_version,
       1 / (1 + exp(-(intercept + w_hr * hr + w_temp * "temp" + w_spo2 * spo2))) AS risk
FROM complete_cases JOIN deployed_models ON kind = 'logistic'
