-- uses: reading_steps
SELECT sensor_id, modality, min(ts_smp) AS start_ts, max(ts_smp) AS end_ts, min(value) AS value,
       count(*) AS readings
FROM (
    SELECT *, count(*) FILTER (value <> previous_value) OVER (
        PARTITION BY sensor_id, modality ORDER BY ts_smp
    ) AS run
    FROM reading_steps
)
GROUP BY sensor_id, modality, run
HAVING readings >= CASE modality WHEN 'hr' THEN 6 WHEN 'temp' THEN 10 WHEN 'SpO2' THEN 15 END
