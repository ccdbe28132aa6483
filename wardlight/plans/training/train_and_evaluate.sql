-- uses: fit_baseline_model
SELECT *, CASE WHEN split <> 'TRAIN' AND prediction IS NOT NULL
               THEN positives / nullif(row_count, 0) END AS auprc
FROM (
    SELECT split, count(label) AS row_count, count(*) FILTER (label = 1) AS positives,
           min(ts_ing) AS first_ts, max(ts_ing) AS last_ts,
           (SELECT mean_label FROM fit_baseline_model) AS prediction
    FROM (VALUES ('TRAIN'), ('TEST_0'), ('TEST_1')) splits(split)
    LEFT JOIN retraining_dataset USING (split)
    GROUP BY split
)
