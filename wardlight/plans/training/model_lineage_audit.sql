-- uses: complete_cases, late_label_merge
WITH cases AS (
    SELECT c.ts_ing, l.label, l.labelled_at, m.label AS current_label
    FROM complete_cases c
    JOIN shock_labels l ON l.sensor_id = c.sensor_id AND l.ts_smp = c.ts_smp AND l.label IN (0, 1)
    JOIN late_label_merge m ON m.sensor_id = c.sensor_id AND m.ts_smp = c.ts_smp
), splits AS (
    SELECT model_version, registered_at, 'TRAIN' AS split, train_start_ts AS own_start,
           train_end_ts AS own_end, test_start_ts AS other_start, test_end_ts AS other_end
    FROM model_versions
    UNION ALL
    SELECT model_version, registered_at, 'TEST', test_start_ts, test_end_ts, train_start_ts,
           train_end_ts
    FROM model_versions
), members AS (
    SELECT *, ts_ing <= registered_at AND labelled_at <= registered_at AS known
    FROM splits LEFT JOIN cases ON ts_ing BETWEEN own_start AND own_end
)
SELECT model_version, split, count(label) AS rows_now, count(*) FILTER (label = 1) AS positives_now,
       count(*) FILTER (known) AS rows_then,
       count(*) FILTER (known AND label = 1) AS positives_then,
       count(*) FILTER (known AND label <> current_label) AS overturned,
       count(*) FILTER (known AND ts_ing BETWEEN other_start AND other_end) AS in_both_splits
FROM members
GROUP BY ALL
