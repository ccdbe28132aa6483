-- Each request that got a score, with its current label if there is one.
-- uses: late_label_merge
SELECT model_version, scored_at::DATE AS score_date, score, label
FROM (SELECT DISTINCT * FROM prediction_log WHERE isfinite(score))
LEFT JOIN late_label_merge USING (sensor_id, ts_smp)
