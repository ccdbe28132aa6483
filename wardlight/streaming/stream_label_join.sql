SELECT DISTINCT request_id, labelled_at, label, sensor_id, ts_smp, model_version, score
FROM prediction_log JOIN shock_labels USING (sensor_id, ts_smp)
WHERE isfinite(score) AND label IN (0, 1)
  AND labelled_at BETWEEN scored_at AND scored_at + INTERVAL 168 HOUR
