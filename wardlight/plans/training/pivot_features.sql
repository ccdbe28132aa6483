SELECT sensor_id, ts_smp, ts_ing, seq,
       max(value) FILTER (modality = 'hr' AND isfinite(value)) AS hr,
       max(value) FILTER (modality = 'temp' AND isfinite(value)) AS "temp",
       max(value) FILTER (modality = 'SpO2' AND isfinite(value)) AS spo2
FROM vitals_history
WHERE flag_type_code = 0
GROUP BY ALL
