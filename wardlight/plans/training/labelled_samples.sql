-- uses: complete_cases
SELECT * EXCLUDE (labelled_at)
FROM complete_cases JOIN shock_labels USING (sensor_id, ts_smp)
WHERE label IN (0, 1)
