-- uses: valid_readings
SELECT sensor_id, modality, date_trunc('hour', ts_smp) AS hour_start, count(*) AS readings,
       min(value) AS value_min, avg(value) AS value_mean, max(value) AS value_max
FROM valid_readings
GROUP BY ALL
