-- uses: pivot_features, late_label_merge
SELECT ts_ing::DATE AS ing_date, count(*) AS samples, count(*) FILTER (whole) AS complete,
       count(label) FILTER (whole) AS labelled, count(*) FILTER (whole AND label = 1) AS positives,
       avg(epoch_us(first_labelled_at) - epoch_us(ts_ing)) FILTER (whole) / 3.6e9 AS mean_delay_h
FROM (SELECT *, list_count([hr, "temp", spo2]) = 3 AS whole FROM pivot_features)
LEFT JOIN late_label_merge USING (sensor_id, ts_smp)
GROUP BY ALL
