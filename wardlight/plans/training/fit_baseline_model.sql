-- uses: retraining_dataset
SELECT avg(label) AS mean_label,
       CASE mean_label WHEN 0 THEN '-inf'::DOUBLE WHEN 1 THEN 'inf'::DOUBLE
            ELSE ln(mean_label / (1 - mean_label)) END AS intercept
FROM retraining_dataset
WHERE split = 'TRAIN'
