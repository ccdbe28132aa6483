-- uses: sustained_fever_episodes, valid_readings
SELECT e.sensor_id, start_ts, end_ts,
       max(value) FILTER (modality = 'temp' AND ts_smp >= start_ts) AS peak_temp,
       count(*) FILTER (modality = 'hr' AND ts_smp >= start_ts) AS hr_readings,
       avg(value) FILTER (modality = 'hr' AND ts_smp >= start_ts) AS hr_mean,
       min(value) FILTER (modality = 'SpO2' AND ts_smp >= start_ts) AS spo2_min,
       avg(value) FILTER (modality = 'hr' AND ts_smp < start_ts) AS hr_before
FROM (SELECT DISTINCT sensor_id, start_ts, end_ts FROM sustained_fever_episodes) e
LEFT JOIN valid_readings r
    ON r.sensor_id = e.sensor_id AND ts_smp BETWEEN start_ts - INTERVAL 2 HOUR AND end_ts
GROUP BY ALL
