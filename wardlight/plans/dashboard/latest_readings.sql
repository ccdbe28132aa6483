-- uses: stored_hot_rows
SELECT sensor_id, (row_number() OVER (PARTITION BY sensor_id ORDER BY ts_smp DESC))::INT AS recency,
       ts_smp, ts_ing, hr, "temp", spo2, battery
FROM stored_hot_rows
QUALIFY recency <= 10
