SELECT seq, modality, sensor_id, ts_smp, value, flag_type_code AS old_code,
       CASE WHEN value IS NULL OR isnan(value) THEN 2
            WHEN value BETWEEN min_value AND max_value THEN 0
            ELSE 1 END::BIGINT AS new_code,
       count(*) AS copies
FROM vitals_history JOIN modality_ranges USING (modality)
WHERE old_code IN (0, 1, 2) AND new_code <> old_code
GROUP BY ALL
