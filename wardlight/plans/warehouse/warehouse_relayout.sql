SELECT ts_smp::DATE AS smp_date, modality, flag_type_code, count(*) AS row_count,
       count(value) AS value_count, count(DISTINCT sensor_id) AS sensor_count,
       min(ts_ing) AS first_ing, max(ts_ing) AS last_ing
FROM vitals_history
GROUP BY ALL
