-- uses: valid_readings
SELECT sensor_id, modality,
       time_bucket(INTERVAL 15 MINUTE, ts_smp) - to_minutes(minutes) AS period_start,
       count(*) AS readings, avg(value) AS value_mean, max(value) AS value_max
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes FROM valid_readings)
WHERE modality IN ('hr', 'temp', 'SpO2')
GROUP BY ALL
