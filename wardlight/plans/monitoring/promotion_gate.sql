-- uses: labelled_samples, deployed_models
WITH scored AS (
    SELECT m.model_version, label,
           1 / (1 + exp(-(c.intercept + c.w_hr * hr + c.w_temp * "temp" + c.w_spo2 * spo2)))
               AS risk,
           avg(label) OVER (PARTITION BY m.model_version ORDER BY risk DESC) AS precise
    FROM labelled_samples
    JOIN model_versions m ON ts_ing BETWEEN m.test_start_ts AND m.test_end_ts
    JOIN deployed_models c ON c.kind = 'logistic'
), areas AS (
    SELECT model_version, coalesce(avg(precise) FILTER (label = 1), 0) AS area
    FROM scored
    GROUP BY ALL
), compared AS (
    SELECT model_version AS previous_version, auprc AS previous_auprc,
           (SELECT area FROM areas NATURAL JOIN deployed_models WHERE kind = 'logistic') AS auprc,
           area AS auprc_legacy
    FROM model_versions LEFT JOIN areas USING (model_version)
    WHERE model_version <> (SELECT model_version FROM deployed_models WHERE kind = 'logistic')
)
SELECT *, CASE WHEN previous_auprc + auprc + auprc_legacy IS NULL THEN 'no_metric'
               WHEN auprc_legacy < previous_auprc - 0.01 THEN 'legacy_loss'
               WHEN auprc > previous_auprc + 0.01 THEN 'accept'
               ELSE 'no_gain' END AS decision
FROM compared
