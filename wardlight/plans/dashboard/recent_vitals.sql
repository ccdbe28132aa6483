-- uses: stored_hot_rows
SELECT sensor_id, ts_smp, hr, "temp", spo2, battery, age_us // 1000 AS age_ms
FROM (SELECT *, epoch_us(max(ts_ing) OVER ()) - epoch_us(ts_smp) AS age_us FROM stored_hot_rows)
WHERE age_us >= 0 AND age_us < 3600000000
