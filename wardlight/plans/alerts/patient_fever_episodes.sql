-- uses: attributed_readings
SELECT patient_id, min(ts_smp) AS start_ts, max(ts_smp) AS end_ts, count(*) AS readings,
       count(DISTINCT sensor_id) AS sensor_count, max(value) AS peak_temp
FROM (
    SELECT *, coalesce(flag_type_code = 0 AND value > 40 AND NOT isnan(value), false) AS high,
           count(*) FILTER (NOT high) OVER (
               PARTITION BY patient_id ORDER BY ts_smp, ts_ing, seq
           ) AS run
    FROM attributed_readings
    WHERE modality = 'temp' AND patient_id IS NOT NULL
)
WHERE high
GROUP BY patient_id, run
HAVING readings >= 3
