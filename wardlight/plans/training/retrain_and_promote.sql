-- uses: train_and_evaluate, split_bounds
WITH measured AS (
    SELECT model_version, display_name,
           (SELECT mean_label FROM fit_baseline_model) AS mean_label,
           (SELECT auprc FROM train_and_evaluate WHERE split = 'TEST_1') AS on_new,
           (SELECT auprc FROM train_and_evaluate WHERE split = 'TEST_0') AS on_old,
           auprc AS recorded
    FROM deployed_models
    WHERE kind = 'mean'
)
SELECT model_version AS previous_version, mean_label, on_new AS auprc, on_old AS auprc_legacy,
       split_bounds.*,
       coalesce(on_old >= recorded - 0.01 AND on_new > recorded + 0.01, false) AS deploy,
       CASE WHEN deploy THEN (SELECT max(model_version) + 1 FROM model_versions) END AS new_version,
       CASE WHEN deploy THEN coalesce(display_name, 'septic-shock-predictor') END AS display_name,
       (SELECT count(*) FROM model_versions) + deploy::INT AS registry_rows
FROM measured POSITIONAL JOIN split_bounds
