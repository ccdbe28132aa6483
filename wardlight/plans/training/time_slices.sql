-- uses: labelled_samples, deployed_models
FROM (
    SELECT s.*, unnest([
        CASE WHEN ts_ing <= train_end_ts THEN 'old_train' END,
        CASE WHEN ts_ing BETWEEN test_start_ts AND test_end_ts THEN 'old_test' END,
        CASE WHEN ts_ing > test_end_ts THEN 'new' END
    ]) AS period
    FROM labelled_samples s JOIN deployed_models ON kind = 'mean' AND ts_ing >= train_start_ts
)
WHERE period IS NOT NULL
