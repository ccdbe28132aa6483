-- uses: ranked_slices
SELECT split, origin, sensor_id, ts_smp, ts_ing, seq, hr, "temp", spo2, label
FROM ranked_slices
WHERE period <> 'old_train' OR place > size - k
