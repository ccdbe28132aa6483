-- uses: pivot_features
FROM pivot_features JOIN shock_labels USING (sensor_id, ts_smp) WHERE label IN (0, 1)
